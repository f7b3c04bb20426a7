SELECT value, count(*) AS copies, min(msg_time) AS first_msg_time
FROM (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM log_messages) WHERE value IS NOT NULL
GROUP BY value HAVING count(*) > 1
