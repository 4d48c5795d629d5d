WITH parsed AS (
    SELECT body_id, list(number ORDER BY place) AS numbers, list(code ORDER BY place) AS codes,
           coalesce(list(key ORDER BY place) FILTER (absent), []) AS absent_fields,
           coalesce(list(key ORDER BY place) FILTER (NOT absent AND code IS NULL AND number IS NULL),
                    []) AS mistyped_fields
    FROM body_fields JOIN field_rules USING (field)
    GROUP BY body_id
)
SELECT body_id, numbers IS NOT NULL AS readable,
       numbers[1] AS flight_month, numbers[2] AS flight_day, numbers[3] AS day_of_week,
       codes[4] AS airline, codes[5] AS origin_airport, codes[6] AS destination_airport,
       numbers[7] AS scheduled_departure, numbers[8] AS scheduled_arrival, numbers[9] AS distance,
       absent_fields, mistyped_fields
FROM request_bodies LEFT JOIN parsed USING (body_id)
