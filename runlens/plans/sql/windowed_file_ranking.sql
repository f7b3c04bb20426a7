WITH buckets AS (
  SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', stored_time))) AS window_start, run_file,
         count(*) AS doc_count, CAST(coalesce(sum(run_sec), 0) AS DOUBLE) AS rank_sum
  FROM run_logs WHERE stored_time IS NOT NULL AND run_file IS NOT NULL GROUP BY 1, 2)
SELECT window_start, CAST(rank AS INTEGER) AS rank, run_file, doc_count, rank_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY doc_count DESC, run_file) AS rank FROM buckets)
WHERE rank <= 10
