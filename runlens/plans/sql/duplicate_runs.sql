SELECT min(log_id) AS first_log_id, count(*) AS copies, run_file, run_time FROM run_logs
GROUP BY run_title, run_file, run_time, stored_time, collected_time, run_sec, large_category, medium_category
HAVING count(*) > 1
