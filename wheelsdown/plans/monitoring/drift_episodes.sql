WITH runs AS (
    SELECT *, count(*) FILTER (NOT drift_detected) OVER in_order AS calm_before,
           lead(request_id) OVER in_order IS NULL AS is_last
    FROM valid_requests
    WINDOW in_order AS (PARTITION BY server_id ORDER BY received_at, request_id)
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY calm_before)::INT AS episode_no,
       first(request_id ORDER BY received_at, request_id) AS first_request_id,
       min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS request_count,
       max(drift_score) AS peak_score, bool_or(is_last) AS still_open
FROM runs
WHERE drift_detected
GROUP BY server_id, calm_before
