SELECT flight_year, flight_month, flight_day,
       row_number() OVER (PARTITION BY flight_year, flight_month, flight_day
                          ORDER BY z DESC, row_id)::INT AS risk_rank,
       row_id, airline, origin_airport, destination_airport, probability
FROM flights JOIN served_flights USING (row_id)
WHERE COLUMNS('^(flight_(year|month|day)|day_of_week|airline|.*_airport|scheduled_.*|distance)$')
      IS NOT NULL
QUALIFY risk_rank <= 10
