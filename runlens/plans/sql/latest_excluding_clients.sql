SELECT log_id, client_ip, collected_time FROM (SELECT log_id, json_extract_string(source_doc, '$.client_ip') AS client_ip, collected_time FROM run_logs)
WHERE client_ip IS NULL OR client_ip NOT IN ('192.168.0.1', '127.0.0.1')
ORDER BY collected_time DESC NULLS LAST, log_id LIMIT 10
