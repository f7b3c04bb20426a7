SELECT count(*) AS total FROM run_logs WHERE stored_time IS NOT NULL AND stored_time BETWEEN TIMESTAMPTZ '2021-03-30 00:20:00+00' AND TIMESTAMPTZ '2021-03-30 00:29:59+00'
