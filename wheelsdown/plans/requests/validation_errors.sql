SELECT id AS request_id, row_number() OVER (PARTITION BY id ORDER BY place)::INT AS error_no,
       field, rule
FROM judged_fields WHERE source = 'call' AND rule IS NOT NULL
UNION ALL
SELECT request_id, 1, 'body', rejection FROM judged_calls WHERE rejection != 'field'
