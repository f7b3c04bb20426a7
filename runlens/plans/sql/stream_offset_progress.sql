SELECT msg_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS distinct_offsets,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(*) - count(DISTINCT msg_offset) AS relanded_rows
FROM log_messages GROUP BY msg_partition
