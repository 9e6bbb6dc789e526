-- Worst, flattest and last drop-off per country, for countries with more than 200 sessions.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH big AS (
  SELECT geoNetwork.country AS country FROM web_sessions GROUP BY 1 HAVING count(*) > 200
), flags AS (
  SELECT geoNetwork.country AS country, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3,
         bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM web_sessions WHERE fullVisitorId IS NOT NULL
  GROUP BY 1, fullVisitorId
), kept AS (
  SELECT flags.* FROM flags JOIN big ON flags.country IS NOT DISTINCT FROM big.country
), cells AS (
  SELECT country, 1 AS step_order, 'Step 1 - Product View' AS funnel_step, count_if(s1) AS users FROM kept GROUP BY country
  UNION ALL SELECT country, 2 AS step_order, 'Step 2 - Add to Cart' AS funnel_step, count_if(s2) AS users FROM kept GROUP BY country
  UNION ALL SELECT country, 3 AS step_order, 'Step 3 - Checkout Started' AS funnel_step, count_if(s3) AS users FROM kept GROUP BY country
  UNION ALL SELECT country, 4 AS step_order, 'Step 4 - Purchase Complete' AS funnel_step, count_if(s4) AS users FROM kept GROUP BY country
), present AS (
  SELECT *, lead(users) OVER (PARTITION BY country ORDER BY step_order) AS next_users
  FROM cells WHERE users > 0
), rated AS (
  SELECT country, step_order, funnel_step,
         (CASE WHEN users <> 0 THEN sign(users - next_users) * ((20000 * abs(CAST(users - next_users AS HUGEINT)) + CAST(users AS HUGEINT)) // (2 * CAST(users AS HUGEINT))) END) AS d
  FROM present WHERE next_users IS NOT NULL
)
SELECT country,
       arg_max(funnel_step, d * 100 - step_order) AS worst_step,
       CAST(max(d) AS DOUBLE) / 100 AS max_dropoff_rate,
       CAST(min(d) AS DOUBLE) / 100 AS min_dropoff_rate,
       CAST(max(d) - min(d) AS DOUBLE) / 100 AS dropoff_spread,
       CAST(arg_max(d, step_order) AS DOUBLE) / 100 AS final_dropoff_rate
FROM rated
GROUP BY country
ORDER BY country NULLS LAST
