SELECT feature, category, count(*) AS request_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM valid_requests UNPIVOT (category FOR feature IN (airline, origin_airport, destination_airport))
ANTI JOIN (FROM model_terms JOIN serving_model USING (model_id)) USING (feature, category)
GROUP BY feature, category
