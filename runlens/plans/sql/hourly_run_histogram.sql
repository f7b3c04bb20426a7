SELECT timezone('UTC', date_trunc('hour', timezone('UTC', stored_time))) AS hour, count(*) AS doc_count,
       CAST(coalesce(sum(run_sec), 0) AS DOUBLE) AS run_sec_total
FROM run_logs WHERE stored_time IS NOT NULL GROUP BY 1
