SELECT body_id, row_number() OVER (PARTITION BY body_id ORDER BY place)::INT AS error_no,
       key AS field,
       CASE WHEN rule = 'missing' AND NOT absent THEN 'wrong_type'
            WHEN rule IN ('bad_minutes', 'not_alphanumeric') THEN 'value_error'
            ELSE rule END AS error_type,
       CASE WHEN rule = 'greater_than' THEN 0
            WHEN rule IN ('greater_than_equal', 'string_too_short') THEN low
            WHEN rule IN ('less_than_equal', 'string_too_long') THEN high END::VARCHAR AS bound
FROM (SELECT id AS body_id, * FROM judged_fields WHERE source = 'body' AND rule IS NOT NULL)
JOIN body_fields USING (body_id, field)
UNION ALL
SELECT id, 1, 'body', 'value_error', NULL
FROM judged_requests WHERE source = 'body' AND rejection != 'field'
UNION ALL
SELECT body_id, 1, 'body', 'unreadable', NULL
FROM request_bodies ANTI JOIN readable_bodies USING (body_id)
