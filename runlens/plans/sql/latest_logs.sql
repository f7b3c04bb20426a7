SELECT * FROM run_logs ORDER BY run_time DESC NULLS LAST, log_id LIMIT 10
