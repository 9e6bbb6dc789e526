-- Visitors with over 2% of all visits who never filled a basket, checked out or bought.
-- DuckDB over the tables registered as views under their names.
WITH rows AS (
  SELECT fullVisitorId, visitId, totals.transactions AS t, coalesce(totals.transactions >= 1, false)
    OR coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type IN ('3', '5'))) > 0, false) AS shops
  FROM web_sessions
), robots AS (
  SELECT fullVisitorId, count(DISTINCT visitId) AS visits, (SELECT count(DISTINCT visitId) FROM rows) AS every
  FROM rows WHERE fullVisitorId IS NOT NULL GROUP BY 1 HAVING NOT bool_or(shops)
), found AS (SELECT * FROM robots WHERE visits * 100 > 2 * every), others AS (
  SELECT coalesce(sum(t), 0) AS t, count(*) AS n FROM rows
  WHERE fullVisitorId IS NULL OR fullVisitorId NOT IN (SELECT fullVisitorId FROM found)
)
SELECT fullVisitorId, visits, CAST((20000 * CAST(visits AS HUGEINT) + every) // (2 * every) AS DOUBLE) / 100 AS visit_share_pct,
  CASE WHEN n > 0 THEN CAST((20000 * CAST(t AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS conversion_without_pct
FROM found, others
