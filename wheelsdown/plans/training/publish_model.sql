SELECT model_id AS source_model_id, feature, category, weight, center, spread
FROM model_terms JOIN newest_candidate USING (model_id)
