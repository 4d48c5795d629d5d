WITH terms AS (
    SELECT id AS row_id, feature,
           coalesce(weight * (amount - center) / if(spread = 0, 1, spread), 0) AS added
    FROM model_inputs
    LEFT JOIN (FROM model_terms JOIN serving_model USING (model_id)) USING (feature, category)
    WHERE source = 'test' AND feature != 'intercept'
), errors AS (
    SELECT *, [if(error > 50, error, ln(1 + exp(least(error, 50))))
               FOR error IN if(arrival_delayed = 1, [-z, added - z], [z, z - added])] AS losses
    FROM scored_tests JOIN serving_model USING (model_id) JOIN terms USING (row_id)
)
SELECT feature, avg(abs(added)) AS mean_contribution,
       avg(losses[2] - losses[1]) AS log_loss_increase,
       count(*) FILTER ((z - added > 0)::INT != prediction) AS changed_predictions
FROM errors
GROUP BY feature
