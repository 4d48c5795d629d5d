SELECT request_id, true AS accepted,
       flight_month, flight_day, day_of_week, airline, origin_airport, destination_airport,
       scheduled_departure, scheduled_arrival, distance
FROM valid_requests
UNION ALL
SELECT request_id, false,
       flight_month, flight_day, day_of_week, airline, origin_airport, destination_airport,
       scheduled_departure, scheduled_arrival, distance
FROM calls ANTI JOIN valid_requests USING (request_id)
WHERE route = '/predict'
