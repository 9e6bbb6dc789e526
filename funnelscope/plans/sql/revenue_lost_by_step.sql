-- Users lost between consecutive steps, priced at the overall AOV.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3,
         bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId
), counts AS (
  SELECT count_if(s1) AS u1, count_if(s2) AS u2, count_if(s3) AS u3, count_if(s4) AS u4 FROM flags
), spend AS (
  SELECT sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev FROM web_sessions
), steps AS (
  SELECT 1 AS step_order, 'Step 1 - Product View' AS funnel_step, u1 AS users, u2 AS next_users, u1 AS top FROM counts
  UNION ALL SELECT 2, 'Step 2 - Add to Cart', u2, u3, u1 FROM counts
  UNION ALL SELECT 3, 'Step 3 - Checkout Started', u3, u4, u1 FROM counts
  UNION ALL SELECT 4, 'Step 4 - Purchase Complete', u4, NULL, u1 FROM counts
), priced AS (SELECT steps.*, (CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS aov_c FROM steps, spend)
SELECT CASE step_order WHEN 1 THEN 'Step 1 to 2 - Did Not Add to Cart'
                       WHEN 2 THEN 'Step 2 to 3 - Cart Abandoned'
                       WHEN 3 THEN 'Step 3 to 4 - Checkout Abandoned' END AS lost_at_step,
       CAST(users - next_users AS BIGINT) AS users_lost,
       CAST((users - next_users) * aov_c AS DOUBLE) / 100 AS potential_revenue_lost_usd
FROM priced
WHERE step_order < 4
ORDER BY potential_revenue_lost_usd DESC NULLS LAST, step_order
