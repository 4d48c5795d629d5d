SELECT logged_at::DATE AS log_date, server_id,
       count(*) FILTER (event = 'prediction_success') AS predictions,
       count(*) FILTER (event = 'prediction_success' AND prediction = 1) AS predicted_delayed,
       count(*) FILTER (event = 'validation_error') AS validation_errors,
       count(*) FILTER (event = 'internal_server_error'
                        OR event = 'http_error' AND status_code >= 500) AS server_errors,
       count(*) FILTER (event = 'http_error' AND coalesce(status_code, 0) < 500) AS client_errors,
       count(*) FILTER (event = 'point_anomaly_detected') AS anomalies,
       count(*) FILTER (event = 'drift_detected') AS drift_alerts,
       count(*) - count(event) AS other_lines,
       avg(probability) FILTER (event = 'prediction_success') AS mean_probability,
       max(latency_ms) FILTER (event = 'prediction_success') AS max_latency_ms
FROM log_lines
GROUP BY log_date, server_id
