-- One-row count of the data problems in the session rows.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH n AS (
  SELECT *, list_transform(hits, lambda x: x.hitNumber) AS nums FROM web_sessions
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT visitId) AS BIGINT) AS distinct_visit_ids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_sessions)) AS BIGINT) AS exact_repeat_rows,
       CAST(count_if(fullVisitorId IS NULL) AS BIGINT) AS null_visitor_rows,
       CAST(count_if(hits IS NULL) AS BIGINT) AS null_hits_rows,
       CAST(count_if(len(hits) = 0) AS BIGINT) AS empty_hits_rows,
       CAST(count_if(totals.transactions = 0) AS BIGINT) AS explicit_zero_rows,
       CAST(count_if(totals.transactions >= 1 AND totals.transactionRevenue IS NULL) AS BIGINT) AS purchase_without_revenue_rows,
       CAST(count_if(coalesce(list_bool_or(list_transform(range(2, len(nums) + 1), lambda i: nums[i] < nums[i - 1])), false)) AS BIGINT)
         AS unordered_hits_rows,
       CAST(count_if(len(list_distinct(nums)) < len(list_filter(nums, lambda x: x IS NOT NULL))) AS BIGINT) AS repeated_hit_rows
FROM n
