-- One-row headline figures over the newest copy of each visit, repeated deliveries removed.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH latest AS (
  SELECT * FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1
), flags AS (
  SELECT fullVisitorId AS v, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS checkout, bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM latest WHERE fullVisitorId IS NOT NULL GROUP BY 1
), u AS (SELECT count_if(checkout) - count_if(bought) AS abandon FROM flags),
t AS (SELECT count(*) AS n, sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev FROM latest)
SELECT CAST(n AS BIGINT) AS total_sessions, CAST(tx AS BIGINT) AS total_transactions,
       CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct, CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS total_revenue_usd,
       CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS avg_order_value,
       CAST(abandon AS BIGINT) AS checkout_abandonment_users,
       CAST(abandon * (CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS checkout_revenue_opportunity
FROM t, u
