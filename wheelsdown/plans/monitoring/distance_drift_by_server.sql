SELECT request_id, server_id, window_size, window_mean, drift_score, drift_detected
FROM valid_requests
