WITH days AS (
    SELECT call_date, feature, count(*) AS request_count, avg(amount) AS day_mean
    FROM valid_requests UNPIVOT (amount FOR feature IN (
        flight_month, flight_day, day_of_week, scheduled_departure, scheduled_arrival, distance))
    GROUP BY ALL
)
SELECT days.*, center AS reference_mean,
       if(request_count >= 20, abs(day_mean - center) / nullif(abs(center), 0), NULL) AS drift_score,
       coalesce(drift_score >= 0.35::DOUBLE, false) AS drift_detected
FROM days LEFT JOIN training_numbers USING (feature)
