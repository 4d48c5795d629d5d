WITH answers AS (
    SELECT body_id, prediction, probability, model_id, anomaly_reasons,
           if(count(*) OVER recent = 20, abs((sum(distance) OVER recent)::DOUBLE / 20 - 800) / 800,
              NULL) AS score
    FROM (FROM judged_requests WHERE source = 'body')
    JOIN (FROM scores WHERE source = 'body') USING (id)
    JOIN serving_model USING (model_id)
    JOIN request_bodies ON body_id = id
    WINDOW recent AS (ORDER BY received_at, body_id ROWS 19 PRECEDING)
)
SELECT body_id, if(model_id IS NULL, 422, 200) AS status_code, prediction = 1 AS arrival_delayed,
       prediction AS delay_risk, probability, model_id, len(anomaly_reasons) > 0 AS anomaly_detected,
       anomaly_reasons,
       if(model_id IS NULL, NULL, coalesce(score >= 0.35::DOUBLE, false)) AS drift_detected,
       score AS distance_drift_score
FROM request_bodies LEFT JOIN answers USING (body_id)
