SELECT row_id, flight_month, flight_day, day_of_week, airline, origin_airport, destination_airport,
       scheduled_departure, scheduled_arrival, distance, arrival_delay, cancelled, diverted
FROM flights
ORDER BY row_id
LIMIT 200000
