WITH pairs AS (
  SELECT large_category, medium_category, count(*) AS doc_count
  FROM run_logs WHERE large_category IS NOT NULL GROUP BY large_category, medium_category)
SELECT large_category, medium_category, doc_count,
       CAST(sum(doc_count) OVER (PARTITION BY large_category) AS BIGINT) AS large_doc_count
FROM pairs QUALIFY medium_category IS NOT NULL
