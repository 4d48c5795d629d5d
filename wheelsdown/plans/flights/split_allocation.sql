WITH classes AS (
    SELECT airline, arrival_delayed, count(*) AS class_rows FROM usable_flights GROUP BY ALL
), airlines AS (
    SELECT airline, sum(class_rows) AS n, (n + 4) // 5 AS tested, n - tested AS trained,
           min(class_rows) > 1 AND least(tested, trained) >= count(*) AS splittable,
           (2 * sum(class_rows * (1 - arrival_delayed)) * trained + n) // (2 * n) AS on_time
    FROM classes GROUP BY airline
)
SELECT airline, arrival_delayed, class_rows, splittable,
       if(splittable, if(arrival_delayed = 0, on_time, trained - on_time), NULL)::BIGINT AS train_rows,
       class_rows - train_rows AS test_rows
FROM classes JOIN airlines USING (airline)
