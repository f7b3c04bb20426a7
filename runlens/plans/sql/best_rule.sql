WITH accepted AS (SELECT * FROM log_rules WHERE query.client_ip IS NULL),
matches AS (
  SELECT l.log_id, r.rule_id, r.priority, r.large_category, r.medium_category
  FROM run_logs l, accepted r
  WHERE (r.query.run_title IS NULL OR (CASE WHEN coalesce(r.query.run_title.negate, false) THEN NOT (l.run_title IS NOT NULL AND (r.query.run_title.any_of IS NULL OR coalesce(list_contains(r.query.run_title.any_of, l.run_title), false)) AND (r.query.run_title.lo IS NULL OR l.run_title >= r.query.run_title.lo) AND (r.query.run_title.hi IS NULL OR l.run_title <= r.query.run_title.hi)) ELSE (l.run_title IS NOT NULL AND (r.query.run_title.any_of IS NULL OR coalesce(list_contains(r.query.run_title.any_of, l.run_title), false)) AND (r.query.run_title.lo IS NULL OR l.run_title >= r.query.run_title.lo) AND (r.query.run_title.hi IS NULL OR l.run_title <= r.query.run_title.hi)) END))
    AND (r.query.run_file IS NULL OR (CASE WHEN coalesce(r.query.run_file.negate, false) THEN NOT (l.run_file IS NOT NULL AND (r.query.run_file.any_of IS NULL OR coalesce(list_contains(r.query.run_file.any_of, l.run_file), false)) AND (r.query.run_file.lo IS NULL OR l.run_file >= r.query.run_file.lo) AND (r.query.run_file.hi IS NULL OR l.run_file <= r.query.run_file.hi)) ELSE (l.run_file IS NOT NULL AND (r.query.run_file.any_of IS NULL OR coalesce(list_contains(r.query.run_file.any_of, l.run_file), false)) AND (r.query.run_file.lo IS NULL OR l.run_file >= r.query.run_file.lo) AND (r.query.run_file.hi IS NULL OR l.run_file <= r.query.run_file.hi)) END))
    AND (r.query.run_time IS NULL OR (CASE WHEN coalesce(r.query.run_time.negate, false) THEN NOT (l.run_time IS NOT NULL AND (r.query.run_time.any_of IS NULL OR coalesce(list_contains(r.query.run_time.any_of, l.run_time), false)) AND (r.query.run_time.lo IS NULL OR l.run_time >= r.query.run_time.lo) AND (r.query.run_time.hi IS NULL OR l.run_time <= r.query.run_time.hi)) ELSE (l.run_time IS NOT NULL AND (r.query.run_time.any_of IS NULL OR coalesce(list_contains(r.query.run_time.any_of, l.run_time), false)) AND (r.query.run_time.lo IS NULL OR l.run_time >= r.query.run_time.lo) AND (r.query.run_time.hi IS NULL OR l.run_time <= r.query.run_time.hi)) END))
    AND (r.query.stored_time IS NULL OR (CASE WHEN coalesce(r.query.stored_time.negate, false) THEN NOT (l.stored_time IS NOT NULL AND (r.query.stored_time.any_of IS NULL OR coalesce(list_contains(r.query.stored_time.any_of, l.stored_time), false)) AND (r.query.stored_time.lo IS NULL OR l.stored_time >= r.query.stored_time.lo) AND (r.query.stored_time.hi IS NULL OR l.stored_time <= r.query.stored_time.hi)) ELSE (l.stored_time IS NOT NULL AND (r.query.stored_time.any_of IS NULL OR coalesce(list_contains(r.query.stored_time.any_of, l.stored_time), false)) AND (r.query.stored_time.lo IS NULL OR l.stored_time >= r.query.stored_time.lo) AND (r.query.stored_time.hi IS NULL OR l.stored_time <= r.query.stored_time.hi)) END))
    AND (r.query.collected_time IS NULL OR (CASE WHEN coalesce(r.query.collected_time.negate, false) THEN NOT (l.collected_time IS NOT NULL AND (r.query.collected_time.any_of IS NULL OR coalesce(list_contains(r.query.collected_time.any_of, l.collected_time), false)) AND (r.query.collected_time.lo IS NULL OR l.collected_time >= r.query.collected_time.lo) AND (r.query.collected_time.hi IS NULL OR l.collected_time <= r.query.collected_time.hi)) ELSE (l.collected_time IS NOT NULL AND (r.query.collected_time.any_of IS NULL OR coalesce(list_contains(r.query.collected_time.any_of, l.collected_time), false)) AND (r.query.collected_time.lo IS NULL OR l.collected_time >= r.query.collected_time.lo) AND (r.query.collected_time.hi IS NULL OR l.collected_time <= r.query.collected_time.hi)) END))
    AND (r.query.run_sec IS NULL OR (CASE WHEN coalesce(r.query.run_sec.negate, false) THEN NOT (l.run_sec IS NOT NULL AND (r.query.run_sec.any_of IS NULL OR coalesce(list_contains(r.query.run_sec.any_of, l.run_sec), false)) AND (r.query.run_sec.lo IS NULL OR l.run_sec >= r.query.run_sec.lo) AND (r.query.run_sec.hi IS NULL OR l.run_sec <= r.query.run_sec.hi)) ELSE (l.run_sec IS NOT NULL AND (r.query.run_sec.any_of IS NULL OR coalesce(list_contains(r.query.run_sec.any_of, l.run_sec), false)) AND (r.query.run_sec.lo IS NULL OR l.run_sec >= r.query.run_sec.lo) AND (r.query.run_sec.hi IS NULL OR l.run_sec <= r.query.run_sec.hi)) END))
    AND (r.query.large_category IS NULL OR (CASE WHEN coalesce(r.query.large_category.negate, false) THEN NOT (l.large_category IS NOT NULL AND (r.query.large_category.any_of IS NULL OR coalesce(list_contains(r.query.large_category.any_of, l.large_category), false)) AND (r.query.large_category.lo IS NULL OR l.large_category >= r.query.large_category.lo) AND (r.query.large_category.hi IS NULL OR l.large_category <= r.query.large_category.hi)) ELSE (l.large_category IS NOT NULL AND (r.query.large_category.any_of IS NULL OR coalesce(list_contains(r.query.large_category.any_of, l.large_category), false)) AND (r.query.large_category.lo IS NULL OR l.large_category >= r.query.large_category.lo) AND (r.query.large_category.hi IS NULL OR l.large_category <= r.query.large_category.hi)) END))
    AND (r.query.medium_category IS NULL OR (CASE WHEN coalesce(r.query.medium_category.negate, false) THEN NOT (l.medium_category IS NOT NULL AND (r.query.medium_category.any_of IS NULL OR coalesce(list_contains(r.query.medium_category.any_of, l.medium_category), false)) AND (r.query.medium_category.lo IS NULL OR l.medium_category >= r.query.medium_category.lo) AND (r.query.medium_category.hi IS NULL OR l.medium_category <= r.query.medium_category.hi)) ELSE (l.medium_category IS NOT NULL AND (r.query.medium_category.any_of IS NULL OR coalesce(list_contains(r.query.medium_category.any_of, l.medium_category), false)) AND (r.query.medium_category.lo IS NULL OR l.medium_category >= r.query.medium_category.lo) AND (r.query.medium_category.hi IS NULL OR l.medium_category <= r.query.medium_category.hi)) END))),
best AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY priority ASC NULLS LAST, rule_id) = 1),
labelled AS (
  SELECT l.*, 
         CASE WHEN b.log_id IS NOT NULL THEN b.large_category ELSE l.large_category END AS new_large,
         CASE WHEN b.log_id IS NOT NULL THEN b.medium_category ELSE l.medium_category END AS new_medium
  FROM run_logs l LEFT JOIN best b ON l.log_id = b.log_id)
SELECT log_id, rule_id, priority FROM best
