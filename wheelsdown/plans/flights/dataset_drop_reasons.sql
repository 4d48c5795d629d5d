SELECT flight_year, flight_month,
       CASE WHEN cancelled IS DISTINCT FROM 0 THEN 'cancelled'
            WHEN diverted IS DISTINCT FROM 0 THEN 'diverted'
            WHEN list_count([flight_month, flight_day, day_of_week, scheduled_departure,
                             scheduled_arrival, distance])
                 + list_count([airline, origin_airport, destination_airport]) < 9
                THEN 'missing_feature'
            WHEN arrival_delay IS NULL OR isnan(arrival_delay) THEN 'missing_delay'
            WHEN arrival_delay > 15 THEN 'kept_delayed' ELSE 'kept_on_time' END AS outcome,
       count(*) AS flight_count,
       count(*) / sum(count(*)) OVER (PARTITION BY flight_year, flight_month) AS month_share
FROM flights
GROUP BY flight_year, flight_month, outcome
