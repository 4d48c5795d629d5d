SELECT * FROM current_runs
