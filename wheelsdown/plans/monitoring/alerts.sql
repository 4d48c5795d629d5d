SELECT request_id, 'point_anomaly_detected' AS alert, server_id, received_at,
       anomaly_reasons AS reasons, NULL::DOUBLE AS window_mean, NULL::DOUBLE AS drift_score
FROM valid_requests WHERE anomaly_reasons != []
UNION ALL
SELECT request_id, 'drift_detected', server_id, received_at, NULL, window_mean, drift_score
FROM valid_requests WHERE drift_detected
