SELECT log_id, run_file FROM run_logs WHERE run_file IN ('/srv/batch/ops/nightly_rollup.sh', '/SRV/BATCH/OPS/NIGHTLY_ROLLUP.SH')
