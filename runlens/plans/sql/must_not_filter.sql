SELECT log_id, run_title FROM run_logs WHERE run_title IS NULL OR run_title NOT IN ('error', 'timeout')
