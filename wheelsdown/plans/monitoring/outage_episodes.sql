WITH runs AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER in_order AS answered_before,
           lead(request_id) OVER in_order IS NULL AS is_last
    FROM valid_requests
    WINDOW in_order AS (PARTITION BY server_id ORDER BY received_at, request_id)
)
SELECT server_id,
       row_number() OVER (PARTITION BY server_id ORDER BY answered_before)::INT AS episode_no,
       first(request_id ORDER BY received_at, request_id) AS first_request_id,
       min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS request_count,
       count(*) FILTER (fault = 'model_missing') AS model_missing,
       count(*) FILTER (fault = 'predict_failed') AS predict_failed,
       count(*) FILTER (fault = 'unhandled') AS unhandled,
       bool_or(is_last) AS still_open
FROM runs
WHERE fault IS NOT NULL
GROUP BY server_id, answered_before
