SELECT log_id, json_extract_string(source_doc, '$.client_ip') AS client_ip FROM run_logs
