SELECT experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY f1 DESC, run_id)::INT AS run_rank,
       run_id, run_name, max_iter, c_value, class_weight, f1
FROM current_runs
WHERE run_status = 'FINISHED' AND NOT isnan(f1)
QUALIFY run_rank <= 3
