-- Four-step funnel per country, each with its own baseline.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT geoNetwork.country AS country, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3,
         bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM web_sessions WHERE fullVisitorId IS NOT NULL
  GROUP BY 1, fullVisitorId
), cells AS (
  SELECT country, 1 AS step_order, 'Step 1 - Product View' AS funnel_step, count_if(s1) AS users FROM flags GROUP BY country
  UNION ALL SELECT country, 2 AS step_order, 'Step 2 - Add to Cart' AS funnel_step, count_if(s2) AS users FROM flags GROUP BY country
  UNION ALL SELECT country, 3 AS step_order, 'Step 3 - Checkout Started' AS funnel_step, count_if(s3) AS users FROM flags GROUP BY country
  UNION ALL SELECT country, 4 AS step_order, 'Step 4 - Purchase Complete' AS funnel_step, count_if(s4) AS users FROM flags GROUP BY country
), present AS (
  SELECT *, first_value(users) OVER (PARTITION BY country ORDER BY step_order) AS top,
            lead(users) OVER (PARTITION BY country ORDER BY step_order) AS next_users
  FROM cells WHERE users > 0
)
SELECT country, funnel_step, CAST(step_order AS BIGINT) AS step_order, CAST(users AS BIGINT) AS users,
       CAST(CASE WHEN top <> 0 THEN sign(users) * ((20000 * abs(CAST(users AS HUGEINT)) + CAST(top AS HUGEINT)) // (2 * CAST(top AS HUGEINT))) END AS DOUBLE) / 100 AS pct_of_country_top, CAST(CASE WHEN users <> 0 THEN sign(users - next_users) * ((20000 * abs(CAST(users - next_users AS HUGEINT)) + CAST(users AS HUGEINT)) // (2 * CAST(users AS HUGEINT))) END AS DOUBLE) / 100 AS dropoff_rate
FROM present
ORDER BY country NULLS LAST, step_order
