SELECT * FROM run_logs
QUALIFY row_number() OVER (PARTITION BY run_title, run_file, run_time, stored_time, collected_time, run_sec, large_category, medium_category ORDER BY log_id) = 1
