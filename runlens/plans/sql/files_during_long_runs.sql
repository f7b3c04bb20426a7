WITH long_runs AS (SELECT log_id, run_time AS lo, run_time + to_seconds(run_sec) AS hi FROM run_logs WHERE run_time IS NOT NULL AND run_sec >= 600),
buckets AS (SELECT r.log_id, l.run_file, count(*) AS doc_count, coalesce(CAST(sum(l.run_sec) AS DOUBLE), 0.0) AS rank_sum
  FROM long_runs r JOIN run_logs l ON l.stored_time BETWEEN r.lo AND r.hi WHERE l.run_file IS NOT NULL GROUP BY r.log_id, l.run_file)
SELECT log_id, CAST(row_number() OVER (PARTITION BY log_id ORDER BY doc_count DESC, run_file) AS INTEGER) AS rank, run_file, doc_count, rank_sum
FROM buckets QUALIFY rank <= 10
