SELECT run_file, CAST(rank AS INTEGER) AS rank, run_title, docs FROM (
  SELECT run_file, run_title, docs, row_number() OVER (PARTITION BY run_file ORDER BY docs DESC, run_title) AS rank
  FROM (SELECT run_file, run_title, count(*) AS docs FROM run_logs WHERE run_file IS NOT NULL AND run_title IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
