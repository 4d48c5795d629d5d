WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY z)
              + (count(*) OVER (PARTITION BY model_id, z) - 1) / 2 AS mid_rank,
           if(arrival_delayed = 1, -z, z) AS error
    FROM scored_tests
)
SELECT model_id, count(*) FILTER (arrival_delayed = 1) AS positives,
       count(*) - positives AS negatives,
       (sum(mid_rank * arrival_delayed) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(if(error > 50, error, ln(1 + exp(least(error, 50))))) AS log_loss
FROM ranked
GROUP BY model_id
