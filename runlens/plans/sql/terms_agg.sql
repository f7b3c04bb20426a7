SELECT run_file, count(*) AS doc_count FROM run_logs WHERE run_file IS NOT NULL GROUP BY run_file
