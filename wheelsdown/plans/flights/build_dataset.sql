SELECT row_id, flight_month, flight_day, day_of_week, airline, origin_airport, destination_airport,
       scheduled_departure, scheduled_arrival, distance, arrival_delayed
FROM usable_flights
