SELECT run_file, count(*) AS docs, count(run_sec) AS timed_docs, min(run_sec) AS min_sec, max(run_sec) AS max_sec,
       CAST(coalesce(sum(run_sec), 0) AS BIGINT) AS total_sec,
       CASE WHEN count(run_sec) > 0 THEN CAST(sum(run_sec) AS DOUBLE) / count(run_sec) END AS avg_sec
FROM run_logs WHERE run_file IS NOT NULL GROUP BY run_file
