SELECT CAST(timezone('UTC', stored_time) AS DATE) AS stored_date, count(*) AS docs,
       avg((epoch_us(stored_time) - epoch_us(run_time)) / 1000000.0) AS avg_delay_sec,
       CAST(floor(max((epoch_us(stored_time) - epoch_us(run_time)) / 1000000.0)) AS BIGINT) AS max_delay_sec,
       count(*) FILTER (WHERE epoch_us(stored_time) - epoch_us(run_time) > 3600000000) AS late_docs
FROM run_logs WHERE run_time IS NOT NULL AND stored_time IS NOT NULL GROUP BY 1
