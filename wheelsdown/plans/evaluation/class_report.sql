WITH scored AS (
    FROM scored_tests JOIN newest_candidate USING (model_id)
), classes AS (
    SELECT class::VARCHAR AS row_name,
           count(*) FILTER (prediction = class AND arrival_delayed = class) AS hits,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (arrival_delayed = class) AS support,
           hits / greatest(predicted, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / (predicted + support) AS f1
    FROM scored, range(2) AS _(class)
    GROUP BY class HAVING predicted + support > 0
)
SELECT row_name, "precision", recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT FROM classes
