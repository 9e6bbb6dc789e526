-- Kaplan-Meier estimate of the share of new visitors who have bought, by their first medium.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (
  SELECT * FROM web_sessions WHERE fullVisitorId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1
), firsts AS (
  SELECT fullVisitorId AS v, visitStartTime AS began, visitNumber AS n, trafficSource.medium AS m FROM visits
  QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId) = 1
), bought AS (
  SELECT fullVisitorId AS v, min(visitStartTime) AS bought_at FROM visits WHERE totals.transactions >= 1 GROUP BY 1
), timed AS (
  SELECT m, bought_at IS NOT NULL AS buyer,
    (epoch_us(coalesce(bought_at, (SELECT max(visitStartTime) FROM web_sessions))) - epoch_us(began)) // 86400000000 AS day
  FROM firsts LEFT JOIN bought USING (v) WHERE n <= 1
), events AS (
  SELECT m, day, (SELECT count(*) FROM timed AS t WHERE t.m IS NOT DISTINCT FROM e.m AND t.day >= e.day) AS at_risk, count(*) AS buyers
  FROM timed AS e WHERE buyer GROUP BY m, day
)
SELECT m AS traffic_medium, day, at_risk, buyers,
  100 * (1 - product(1 - buyers / at_risk) OVER (PARTITION BY m ORDER BY day)) AS purchased_pct
FROM events
