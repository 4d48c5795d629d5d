WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (arrival_delayed = 0) AS on_time,
           n - (n + 4) // 5 AS trained, (2 * on_time * trained + n) // (2 * n) AS trained_on_time
    FROM usable_flights
), cells AS (
    SELECT unnest(['train', 'train', 'test', 'test']) AS split,
           unnest([0, 1, 0, 1]) AS arrival_delayed,
           unnest([trained_on_time, trained - trained_on_time, on_time - trained_on_time,
                   n - on_time - trained + trained_on_time]) AS flight_count
    FROM sizes
)
SELECT *, flight_count / sum(flight_count) OVER (PARTITION BY split) AS side_share
FROM cells
WHERE flight_count > 0
