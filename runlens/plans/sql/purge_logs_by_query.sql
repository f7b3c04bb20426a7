SELECT * FROM run_logs WHERE stored_time IS NULL OR stored_time >= TIMESTAMPTZ '2021-03-08 00:00:00+00'
