SELECT run_file, last_run,
       CAST(floor((epoch_us(TIMESTAMPTZ '2021-04-01 00:00:00+00') - epoch_us(last_run)) / 3600000000.0) AS BIGINT) AS hours_since
FROM (SELECT run_file, max(run_time) AS last_run FROM run_logs WHERE run_file IS NOT NULL AND run_time IS NOT NULL GROUP BY run_file)
WHERE epoch_us(TIMESTAMPTZ '2021-04-01 00:00:00+00') - epoch_us(last_run) > 24 * 3600000000
