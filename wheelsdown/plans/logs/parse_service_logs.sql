SELECT log_id, logged_at, server_id, event, path, status_code, prediction, probability, latency_ms,
       window_mean, drift_score, reasons, len(errors)::INT AS error_count
FROM log_lines
WHERE event IS NOT NULL
