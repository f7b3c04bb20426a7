SELECT log_id, run_time, position FROM (
  SELECT log_id, run_time, row_number() OVER (ORDER BY run_time DESC NULLS LAST, log_id) AS position FROM run_logs)
WHERE position BETWEEN 21 AND 30
