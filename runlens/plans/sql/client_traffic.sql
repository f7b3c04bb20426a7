SELECT client_ip, count(*) AS docs, CAST(coalesce(sum(run_sec), 0) AS BIGINT) AS run_sec_total
FROM (SELECT json_extract_string(source_doc, '$.client_ip') AS client_ip, run_sec FROM run_logs) WHERE client_ip IS NOT NULL GROUP BY client_ip
