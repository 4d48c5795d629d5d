SELECT stored.airline, count(*) AS flight_count, count(rejection) AS rejected_count,
       count(*) FILTER (rejection IS NULL
           AND [stored.airline, stored.origin_airport, stored.destination_airport]
            != [judged.airline, judged.origin_airport, judged.destination_airport]) AS recoded_count,
       count(*) FILTER (rejection IS NULL AND anomaly_reasons != []) AS anomalous_count,
       rejected_count / flight_count AS rejected_share
FROM usable_flights AS stored
JOIN (FROM judged_requests WHERE source = 'flight') AS judged ON id = row_id
GROUP BY stored.airline
