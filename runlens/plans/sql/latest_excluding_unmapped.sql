SELECT log_id, collected_time FROM run_logs ORDER BY collected_time DESC NULLS LAST, log_id LIMIT 10
