-- Step-by-device cross-tab of per-device funnel users.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT device.deviceCategory AS d, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3, bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM web_sessions WHERE fullVisitorId IS NOT NULL AND device.deviceCategory IN ('desktop', 'mobile', 'tablet')
  GROUP BY 1, 2
), steps AS (
  SELECT 1 AS step_order, 'Step 1 - Product View' AS funnel_step, count_if(s1 AND d = 'desktop') AS desktop, count_if(s1 AND d = 'mobile') AS mobile, count_if(s1 AND d = 'tablet') AS tablet FROM flags
  UNION ALL SELECT 2 AS step_order, 'Step 2 - Add to Cart' AS funnel_step, count_if(s2 AND d = 'desktop') AS desktop, count_if(s2 AND d = 'mobile') AS mobile, count_if(s2 AND d = 'tablet') AS tablet FROM flags
  UNION ALL SELECT 3 AS step_order, 'Step 3 - Checkout Started' AS funnel_step, count_if(s3 AND d = 'desktop') AS desktop, count_if(s3 AND d = 'mobile') AS mobile, count_if(s3 AND d = 'tablet') AS tablet FROM flags
  UNION ALL SELECT 4 AS step_order, 'Step 4 - Purchase Complete' AS funnel_step, count_if(s4 AND d = 'desktop') AS desktop, count_if(s4 AND d = 'mobile') AS mobile, count_if(s4 AND d = 'tablet') AS tablet FROM flags

)
SELECT CAST(step_order AS BIGINT) AS step_order, funnel_step, CAST(desktop AS BIGINT) AS desktop,
       CAST(mobile AS BIGINT) AS mobile, CAST(tablet AS BIGINT) AS tablet
FROM steps
ORDER BY step_order
