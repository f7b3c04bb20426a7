WITH flags AS (
  SELECT rule_id, query,
    (query.run_title IS NULL AND query.run_file IS NULL AND query.run_time IS NULL AND query.stored_time IS NULL
     AND query.collected_time IS NULL AND query.run_sec IS NULL AND query.large_category IS NULL
     AND query.medium_category IS NULL AND query.client_ip IS NULL) AS no_clause,
    (coalesce(len(query.run_title.any_of) = 0, false) OR coalesce(len(query.run_file.any_of) = 0, false)
     OR coalesce(len(query.run_time.any_of) = 0, false) OR coalesce(len(query.stored_time.any_of) = 0, false)
     OR coalesce(len(query.collected_time.any_of) = 0, false) OR coalesce(len(query.run_sec.any_of) = 0, false)
     OR coalesce(len(query.large_category.any_of) = 0, false) OR coalesce(len(query.medium_category.any_of) = 0, false)
     OR coalesce(len(query.client_ip.any_of) = 0, false)) AS empty_any_of,
    (coalesce(query.run_title.lo > query.run_title.hi, false) OR coalesce(query.run_file.lo > query.run_file.hi, false)
     OR coalesce(query.run_time.lo > query.run_time.hi, false) OR coalesce(query.stored_time.lo > query.stored_time.hi, false)
     OR coalesce(query.collected_time.lo > query.collected_time.hi, false) OR coalesce(query.run_sec.lo > query.run_sec.hi, false)
     OR coalesce(query.large_category.lo > query.large_category.hi, false)
     OR coalesce(query.medium_category.lo > query.medium_category.hi, false)
     OR coalesce(query.client_ip.lo > query.client_ip.hi, false)) AS lo_above_hi,
    (query.client_ip IS NOT NULL) AS undeclared_field,
    (count(*) OVER (PARTITION BY query) > 1) AS same_predicate
  FROM log_rules)
SELECT rule_id, 'no_clause' AS problem FROM flags WHERE no_clause
UNION ALL SELECT rule_id, 'empty_any_of' FROM flags WHERE empty_any_of
UNION ALL SELECT rule_id, 'lo_above_hi' FROM flags WHERE lo_above_hi
UNION ALL SELECT rule_id, 'undeclared_field' FROM flags WHERE undeclared_field
UNION ALL SELECT rule_id, 'same_predicate' FROM flags WHERE same_predicate
