WITH asked AS (
    SELECT call_date, feature, category, count(*) AS requests,
           count(*) / sum(count(*)) OVER (PARTITION BY call_date, feature) AS share
    FROM valid_requests UNPIVOT (category FOR feature IN (airline, origin_airport, destination_airport))
    GROUP BY call_date, feature, category
)
SELECT call_date, feature, sum(requests)::BIGINT AS request_count,
       1 - sum(least(share, coalesce(row_count, 0) / (SELECT count(*) FROM train_flights)))
           AS shifted_share,
       sum(if(row_count IS NULL, share, 0)) AS unseen_share
FROM asked LEFT JOIN training_codes USING (feature, category)
GROUP BY call_date, feature
