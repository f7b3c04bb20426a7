SELECT DISTINCT ON (msg_partition, msg_offset) * FROM log_messages
