-- Share of product-viewing users who purchased.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT fullVisitorId AS v, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS viewed, bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1
), t AS (SELECT count_if(viewed) AS viewers, count_if(bought) AS purchasers FROM flags)
SELECT CAST(viewers AS BIGINT) AS viewers, CAST(purchasers AS BIGINT) AS purchasers,
       CAST(CASE WHEN viewers <> 0 THEN sign(purchasers) * ((20000 * abs(CAST(purchasers AS HUGEINT)) + CAST(viewers AS HUGEINT)) // (2 * CAST(viewers AS HUGEINT))) END AS DOUBLE) / 100 AS completion_rate_pct
FROM t
