SELECT row_id, feature, category, column_index
FROM test_flights UNPIVOT (category FOR feature IN (airline, origin_airport, destination_airport))
JOIN training_codes USING (feature, category)
