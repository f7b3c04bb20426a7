SELECT log_id, client_ip, collected_time FROM (SELECT log_id, json_extract_string(source_doc, '$.client_ip') AS client_ip, collected_time FROM run_logs) l
WHERE client_ip IS NULL OR client_ip NOT IN (SELECT client_ip FROM excluded_clients)
ORDER BY collected_time DESC NULLS LAST, log_id LIMIT 10
