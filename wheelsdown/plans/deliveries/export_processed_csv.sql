SELECT 'train' AS split, * EXCLUDE (row_id) FROM train_flights
UNION ALL
SELECT 'test', * EXCLUDE (row_id) FROM test_flights
