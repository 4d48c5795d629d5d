SELECT row_id, model_id, probability, prediction, unknown_codes
FROM flights JOIN served_flights USING (row_id)
WHERE COLUMNS('^(flight_month|flight_day|day_of_week|airline|.*_airport|scheduled_.*|distance)$')
      IS NOT NULL
