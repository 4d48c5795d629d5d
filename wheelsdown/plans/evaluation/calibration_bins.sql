SELECT least(floor(10 * probability), 9)::INT AS probability_bin, count(*) AS flight_count,
       count(*) FILTER (arrival_delayed = 1) AS delayed_count,
       avg(probability) AS mean_probability, delayed_count / flight_count AS observed_rate
FROM usable_flights JOIN served_flights USING (row_id)
GROUP BY probability_bin
