SELECT request_id, received_at, distance, scheduled_departure, anomaly_reasons
FROM valid_requests
WHERE anomaly_reasons != []
