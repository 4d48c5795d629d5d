WITH in_force AS (
    SELECT request_id, server_id, received_at,
           coalesce(max(model_id) FILTER (stage = 'published'),
                    max(model_id) FILTER (stage = 'candidate')) AS current_id
    FROM valid_requests LEFT JOIN stored_models ON saved_at <= received_at
    GROUP BY ALL
), loaded AS (
    SELECT *, first_value(current_id IGNORE NULLS) OVER (
                  PARTITION BY server_id ORDER BY received_at, request_id) AS model_id
    FROM in_force
)
SELECT request_id, server_id, model_id, probability, model_id != current_id AS outdated
FROM loaded LEFT JOIN request_scores USING (request_id, model_id)
