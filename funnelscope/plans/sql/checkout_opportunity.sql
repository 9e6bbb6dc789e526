-- Checkout starters minus purchasers, priced at the overall AOV.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT fullVisitorId AS v, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS checkout, bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1
), u AS (SELECT count_if(checkout) - count_if(bought) AS abandon FROM flags),
t AS (SELECT sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev FROM web_sessions)
SELECT CAST(abandon AS BIGINT) AS users_affected,
       CAST(abandon * (CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS revenue_opportunity_usd
FROM t, u
