WITH settings AS (
    FROM unnest([20, 100, 500]) AS _(size), unnest([20, 35, 50]) AS __(threshold_pct)
), windows AS (
    SELECT size, threshold_pct, server_id, row_number() OVER recent AS seen,
           seen >= size
           AND 100 * abs(sum(distance) OVER recent - 800 * size) >= threshold_pct * 800 * size AS alerts
    FROM valid_requests, settings
    WINDOW recent AS (PARTITION BY size, threshold_pct, server_id ORDER BY received_at, request_id
                      ROWS size - 1 PRECEDING)
), compared AS (
    SELECT *, lag(alerts, 1, false) OVER (PARTITION BY size, threshold_pct, server_id ORDER BY seen)
              AS alerted
    FROM windows
)
SELECT size AS window_size, threshold_pct, count(*) FILTER (seen >= size) AS window_count,
       count(*) FILTER (alerts) AS alert_count,
       count(*) FILTER (alerts AND NOT alerted) AS episode_count
FROM settings LEFT JOIN compared USING (size, threshold_pct)
GROUP BY size, threshold_pct
