SELECT arrival_delayed, count(*) AS class_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM train_flights
GROUP BY arrival_delayed
