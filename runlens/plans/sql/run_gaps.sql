SELECT run_file, gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0) AS BIGINT) AS gap_sec
FROM (SELECT run_file, lag(run_time) OVER (PARTITION BY run_file ORDER BY run_time) AS gap_start, run_time AS gap_end
      FROM (SELECT DISTINCT run_file, run_time FROM run_logs WHERE run_file IS NOT NULL AND run_time IS NOT NULL))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
