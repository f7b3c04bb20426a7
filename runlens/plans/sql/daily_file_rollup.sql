SELECT CAST(timezone('UTC', stored_time) AS DATE) AS stored_date, run_file, count(*) AS docs,
       CAST(coalesce(sum(run_sec), 0) AS BIGINT) AS run_sec_total
FROM run_logs WHERE stored_time IS NOT NULL AND run_file IS NOT NULL GROUP BY 1, 2
