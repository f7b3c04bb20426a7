WITH listed AS (
  SELECT client_ip, CASE WHEN regexp_matches(lower(trim(client_ip)), '^[0-9]{1,3}(\.[0-9]{1,3}){3}$')
                         THEN regexp_replace(lower(trim(client_ip)), '(^|\.)0+([0-9])', '\1\2', 'g')
                         ELSE lower(trim(client_ip)) END AS norm
  FROM (SELECT DISTINCT client_ip FROM excluded_clients)),
logs AS (
  SELECT client_ip, CASE WHEN regexp_matches(lower(trim(client_ip)), '^[0-9]{1,3}(\.[0-9]{1,3}){3}$')
                         THEN regexp_replace(lower(trim(client_ip)), '(^|\.)0+([0-9])', '\1\2', 'g')
                         ELSE lower(trim(client_ip)) END AS norm
  FROM (SELECT json_extract_string(source_doc, '$.client_ip') AS client_ip FROM run_logs)
  WHERE client_ip IS NOT NULL)
SELECT l.client_ip,
       (SELECT count(*) FROM logs g WHERE g.client_ip = l.client_ip) AS exact_docs,
       (SELECT count(*) FROM logs g WHERE g.norm = l.norm) AS normalised_docs
FROM listed l
