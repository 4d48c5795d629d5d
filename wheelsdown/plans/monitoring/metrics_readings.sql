WITH totals AS (
    SELECT request_id, server_id, received_at,
           (sum(COLUMNS('_total$')) OVER (PARTITION BY server_id ORDER BY received_at, request_id))::BIGINT
    FROM counted_calls
), setters AS (
    SELECT request_id,
           last_value(if(valid, request_id, NULL) IGNORE NULLS) OVER so_far AS last_valid,
           last_value(if(valid AND fault IS NULL, request_id, NULL) IGNORE NULLS) OVER so_far
               AS last_success
    FROM judged_calls
    WINDOW so_far AS (PARTITION BY server_id ORDER BY received_at, request_id)
    QUALIFY route = '/metrics'
)
SELECT totals.*,
       success.probability AS last_prediction_probability, success.latency_ms AS last_latency_ms,
       coalesce(latest.window_size, 0) AS distance_window_size,
       latest.window_mean AS distance_window_mean, latest.drift_score AS distance_drift_score,
       coalesce(latest.drift_detected, false) AS drift_detected
FROM totals JOIN setters USING (request_id)
LEFT JOIN served_requests AS success ON success.request_id = last_success
LEFT JOIN valid_requests AS latest ON latest.request_id = last_valid
