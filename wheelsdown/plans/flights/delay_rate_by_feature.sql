WITH banded AS (
    SELECT * REPLACE (floor(scheduled_departure / 100)::BIGINT AS scheduled_departure,
                      floor(scheduled_arrival / 100)::BIGINT AS scheduled_arrival,
                      floor(distance / 250)::BIGINT * 250 AS distance)
    FROM usable_flights
)
SELECT feature, feature_value, count(*) AS flight_count,
       count(*) FILTER (arrival_delayed = '1') AS delayed_count,
       delayed_count / flight_count AS delay_rate,
       delay_rate / (SELECT nullif(avg(arrival_delayed), 0) FROM usable_flights) AS lift
FROM (SELECT COLUMNS(*)::VARCHAR FROM banded) UNPIVOT (feature_value FOR feature IN (
       flight_month, flight_day, day_of_week, airline, origin_airport, destination_airport,
       scheduled_departure, scheduled_arrival, distance))
GROUP BY feature, feature_value
