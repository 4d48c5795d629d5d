WITH totals AS (
    SELECT server_id, sum(COLUMNS('_total$'))::BIGINT FROM counted_calls GROUP BY server_id
), last_success AS (
    SELECT DISTINCT ON (server_id) server_id, probability, latency_ms
    FROM served_requests WHERE fault IS NULL ORDER BY received_at DESC, request_id DESC
), last_valid AS (
    SELECT DISTINCT ON (server_id) server_id, window_size, window_mean, drift_score, drift_detected
    FROM valid_requests ORDER BY received_at DESC, request_id DESC
)
SELECT totals.*, probability AS last_prediction_probability, latency_ms AS last_latency_ms,
       coalesce(window_size, 0) AS distance_window_size, window_mean AS distance_window_mean,
       drift_score AS distance_drift_score, coalesce(drift_detected, false) AS drift_detected
FROM totals LEFT JOIN last_success USING (server_id) LEFT JOIN last_valid USING (server_id)
