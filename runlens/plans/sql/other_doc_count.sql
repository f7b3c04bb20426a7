WITH buckets AS (
  SELECT run_file, count(*) AS doc_count, CAST(coalesce(sum(run_sec), 0) AS DOUBLE) AS rank_sum
  FROM run_logs WHERE stored_time IS NOT NULL AND stored_time BETWEEN TIMESTAMPTZ '2021-03-30 00:20:00+00' AND TIMESTAMPTZ '2021-03-30 00:29:59+00' AND run_file IS NOT NULL GROUP BY run_file)
SELECT CAST(coalesce(sum(doc_count), 0) AS BIGINT) AS other_doc_count FROM (SELECT doc_count FROM buckets ORDER BY doc_count DESC, run_file OFFSET 10)
