SELECT call_date, server_id, count(*) AS call_count,
       count(*) FILTER (rejection = 'field') AS rejected_field,
       count(*) FILTER (rejection = 'same_airports') AS rejected_same_airports,
       count(*) FILTER (rejection = 'day_not_in_month') AS rejected_calendar,
       count(*) FILTER (valid) AS accepted, (call_count - accepted) / call_count AS rejection_rate
FROM judged_calls
WHERE route = '/predict'
GROUP BY call_date, server_id
