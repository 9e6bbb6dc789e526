-- Step-by-medium cross-tab of per-medium funnel users, one column per traffic medium.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT coalesce(trafficSource.medium, 'NULL') AS d, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3,
         bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM web_sessions WHERE fullVisitorId IS NOT NULL
  GROUP BY 1, 2
), steps AS (
  SELECT 1 AS step_order, 'Step 1 - Product View' AS funnel_step, count_if(s1 AND d = '(none)') AS "(none)", count_if(s1 AND d = 'organic') AS "organic", count_if(s1 AND d = 'referral') AS "referral", count_if(s1 AND d = 'affiliate') AS "affiliate", count_if(s1 AND d = 'cpc') AS "cpc", count_if(s1 AND d = 'cpm') AS "cpm", count_if(s1 AND d = '(not set)') AS "(not set)" FROM flags
  UNION ALL SELECT 2 AS step_order, 'Step 2 - Add to Cart' AS funnel_step, count_if(s2 AND d = '(none)') AS "(none)", count_if(s2 AND d = 'organic') AS "organic", count_if(s2 AND d = 'referral') AS "referral", count_if(s2 AND d = 'affiliate') AS "affiliate", count_if(s2 AND d = 'cpc') AS "cpc", count_if(s2 AND d = 'cpm') AS "cpm", count_if(s2 AND d = '(not set)') AS "(not set)" FROM flags
  UNION ALL SELECT 3 AS step_order, 'Step 3 - Checkout Started' AS funnel_step, count_if(s3 AND d = '(none)') AS "(none)", count_if(s3 AND d = 'organic') AS "organic", count_if(s3 AND d = 'referral') AS "referral", count_if(s3 AND d = 'affiliate') AS "affiliate", count_if(s3 AND d = 'cpc') AS "cpc", count_if(s3 AND d = 'cpm') AS "cpm", count_if(s3 AND d = '(not set)') AS "(not set)" FROM flags
  UNION ALL SELECT 4 AS step_order, 'Step 4 - Purchase Complete' AS funnel_step, count_if(s4 AND d = '(none)') AS "(none)", count_if(s4 AND d = 'organic') AS "organic", count_if(s4 AND d = 'referral') AS "referral", count_if(s4 AND d = 'affiliate') AS "affiliate", count_if(s4 AND d = 'cpc') AS "cpc", count_if(s4 AND d = 'cpm') AS "cpm", count_if(s4 AND d = '(not set)') AS "(not set)" FROM flags
)
SELECT CAST(step_order AS BIGINT) AS step_order, funnel_step,
       CAST("(none)" AS BIGINT) AS "(none)",
       CAST("(not set)" AS BIGINT) AS "(not set)",
       CAST("affiliate" AS BIGINT) AS "affiliate",
       CAST("cpc" AS BIGINT) AS "cpc",
       CAST("cpm" AS BIGINT) AS "cpm",
       CAST("organic" AS BIGINT) AS "organic",
       CAST("referral" AS BIGINT) AS "referral"
FROM steps
ORDER BY step_order
