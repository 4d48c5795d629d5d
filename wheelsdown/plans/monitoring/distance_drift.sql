WITH shared AS (
    SELECT request_id, row_number() OVER recent AS sequence_no, sum(distance) OVER recent AS total
    FROM valid_requests
    WINDOW recent AS (ORDER BY received_at, request_id ROWS 19 PRECEDING)
)
SELECT request_id, sequence_no, if(sequence_no >= 20, total::DOUBLE / 20, NULL) AS window_mean,
       abs(window_mean - 800) / 800 AS drift_score,
       coalesce(drift_score >= 0.35::DOUBLE, false) AS drift_detected
FROM shared
