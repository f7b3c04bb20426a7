SELECT run_file, CAST(rank AS INTEGER) AS rank, log_id, run_sec FROM (
  SELECT run_file, log_id, run_sec, row_number() OVER (PARTITION BY run_file ORDER BY run_sec DESC, log_id) AS rank
  FROM run_logs WHERE run_file IS NOT NULL AND run_sec IS NOT NULL) WHERE rank <= 3
