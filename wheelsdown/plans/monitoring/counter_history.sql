WITH hours AS (
    SELECT server_id, unnest(generate_series(
               date_trunc('hour', min(received_at)), max(received_at), INTERVAL 1 HOUR)) AS hour_start
    FROM calls GROUP BY server_id
), busy_hours AS (
    SELECT server_id, date_trunc('hour', received_at) AS hour_start, sum(COLUMNS('_total$'))
    FROM counted_calls GROUP BY server_id, hour_start
)
SELECT server_id, hour_start,
       (sum(COLUMNS('_total$')) OVER (PARTITION BY server_id ORDER BY hour_start))::BIGINT
FROM hours LEFT JOIN busy_hours USING (server_id, hour_start)
