SELECT c_value, max_iter, class_weight, count(*) AS run_count,
       count(*) FILTER (run_status = 'FINISHED') AS finished_count,
       count(*) FILTER (run_status = 'FAILED') AS failed_count,
       avg(result) AS mean_f1, min(result) AS min_f1, max(result) AS max_f1
FROM (SELECT *, if(run_status = 'FINISHED' AND NOT isnan(f1), f1, NULL) AS result FROM current_runs)
GROUP BY c_value, max_iter, class_weight
