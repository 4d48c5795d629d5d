SELECT if(json_type(error, '$.loc[1]') = 'VARCHAR', error ->> '$.loc[1]', 'body') AS field,
       if(json_type(error, '$.type') = 'VARCHAR', error ->> '$.type', NULL) AS error_type,
       count(*) AS error_count, count(DISTINCT log_id) AS event_count,
       count(DISTINCT server_id) AS server_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT *, unnest(errors) AS error FROM log_lines WHERE event = 'validation_error')
WHERE json_type(error) = 'OBJECT'
GROUP BY field, error_type
