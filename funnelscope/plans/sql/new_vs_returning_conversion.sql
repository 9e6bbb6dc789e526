-- Conversion, revenue and funnel ends of first visits (visitNumber = 1) against returning visits.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH s AS (
  SELECT CASE WHEN visitNumber = 1 THEN 'new' ELSE 'returning' END AS visit_type, fullVisitorId, totals, hits
  FROM web_sessions
), t AS (SELECT visit_type, count(*) AS n, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
                sum(totals.transactionRevenue) AS rev
         FROM s GROUP BY 1
), f AS (
  SELECT visit_type, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS viewed,
         bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM s WHERE fullVisitorId IS NOT NULL GROUP BY 1, 2
), u AS (SELECT visit_type, count_if(viewed) AS viewers, count_if(bought) AS purchasers FROM f GROUP BY 1),
j AS (SELECT t.*, coalesce(u.viewers, 0) AS viewers, coalesce(u.purchasers, 0) AS purchasers FROM t LEFT JOIN u USING (visit_type))
SELECT visit_type, CAST(n AS BIGINT) AS total_sessions, CAST(users AS BIGINT) AS unique_users, CAST(tx AS BIGINT) AS transactions,
       CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd,
       CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd,
       CAST(viewers AS BIGINT) AS viewers, CAST(purchasers AS BIGINT) AS purchasers,
       CAST(CASE WHEN viewers <> 0 THEN sign(purchasers) * ((20000 * abs(CAST(purchasers AS HUGEINT)) + CAST(viewers AS HUGEINT)) // (2 * CAST(viewers AS HUGEINT))) END AS DOUBLE) / 100 AS completion_rate_pct
FROM j
ORDER BY visit_type
