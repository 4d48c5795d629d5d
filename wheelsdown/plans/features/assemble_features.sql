WITH both_sets AS (
    SELECT 'train' AS split, * FROM train_flights UNION ALL SELECT 'test', * FROM test_flights
), cells AS (
    SELECT split, row_id, column_index, 1::DOUBLE AS entry
    FROM both_sets UNPIVOT (category FOR feature IN (airline, origin_airport, destination_airport))
    JOIN training_codes USING (feature, category)
    UNION ALL
    SELECT split, row_id,
           (SELECT count(*) FROM training_codes) + dense_rank() OVER (ORDER BY place) - 1, scaled
    FROM scaled_numbers JOIN field_rules ON field = feature
)
SELECT split, row_id, arrival_delayed,
       (SELECT count(*) + 6 FROM training_codes)::INT AS vector_size,
       list(column_index::INT ORDER BY column_index) AS positions,
       list(entry ORDER BY column_index) AS entries
FROM both_sets JOIN cells USING (split, row_id)
GROUP BY split, row_id, arrival_delayed
