SELECT call_date, count(*) AS request_count,
       count(*) FILTER (candidate.prediction > serving.prediction) AS newly_delayed,
       count(*) FILTER (candidate.prediction < serving.prediction) AS newly_on_time,
       avg(abs(candidate.probability - serving.probability)) AS mean_gap,
       max(abs(candidate.probability - serving.probability)) AS max_gap
FROM served_requests AS serving
JOIN (FROM request_scores JOIN newest_candidate USING (model_id)) AS candidate USING (request_id)
GROUP BY call_date
