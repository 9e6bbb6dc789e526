-- Viewers, purchasers and completion rate per traffic medium.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT trafficSource.medium AS traffic_medium, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS viewed, bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM web_sessions GROUP BY 1, 2
), t AS (
  SELECT traffic_medium, count_if(viewed AND v IS NOT NULL) AS viewers, count_if(bought AND v IS NOT NULL) AS purchasers
  FROM flags GROUP BY 1
)
SELECT traffic_medium, CAST(viewers AS BIGINT) AS viewers, CAST(purchasers AS BIGINT) AS purchasers,
       CAST(CASE WHEN viewers <> 0 THEN sign(purchasers) * ((20000 * abs(CAST(purchasers AS HUGEINT)) + CAST(viewers AS HUGEINT)) // (2 * CAST(viewers AS HUGEINT))) END AS DOUBLE) / 100 AS completion_rate_pct
FROM t
ORDER BY completion_rate_pct DESC NULLS LAST, traffic_medium NULLS LAST
