SELECT count(*) AS deleted, CAST(0 AS BIGINT) AS remaining FROM log_rules
