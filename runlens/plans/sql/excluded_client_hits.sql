SELECT e.client_ip, count(l.client_ip) AS docs
FROM (SELECT DISTINCT client_ip FROM excluded_clients) e
LEFT JOIN (SELECT json_extract_string(source_doc, '$.client_ip') AS client_ip FROM run_logs) l ON l.client_ip = e.client_ip
GROUP BY e.client_ip
