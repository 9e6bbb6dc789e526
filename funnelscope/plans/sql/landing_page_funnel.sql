-- Four-step funnel per landing page with more than 200 sessions, each with its own baseline.
-- Landing page: the path of the visit's lowest-numbered hit (unnumbered hits skipped; on a tie
-- the smallest path). The floor counts every session of the page, visitor id or not.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH landed AS (
  SELECT *, (SELECT min(h.page.pagePath) FROM (SELECT unnest(hits) AS h) u
             WHERE h.hitNumber = (SELECT min(g.hitNumber) FROM (SELECT unnest(hits) AS g) v)) AS landing_page
  FROM web_sessions
), busy AS (
  SELECT landing_page FROM landed GROUP BY 1 HAVING count(*) > 200
), flags AS (
  SELECT landing_page, fullVisitorId AS v,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS s1,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS s2,
         bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS s3,
         bool_or(coalesce(totals.transactions >= 1, false)) AS s4
  FROM landed WHERE fullVisitorId IS NOT NULL
    AND EXISTS (SELECT 1 FROM busy b WHERE b.landing_page IS NOT DISTINCT FROM landed.landing_page)
  GROUP BY 1, fullVisitorId
), cells AS (
  SELECT landing_page, 1 AS step_order, 'Step 1 - Product View' AS funnel_step, count_if(s1) AS users FROM flags GROUP BY landing_page
  UNION ALL SELECT landing_page, 2 AS step_order, 'Step 2 - Add to Cart' AS funnel_step, count_if(s2) AS users FROM flags GROUP BY landing_page
  UNION ALL SELECT landing_page, 3 AS step_order, 'Step 3 - Checkout Started' AS funnel_step, count_if(s3) AS users FROM flags GROUP BY landing_page
  UNION ALL SELECT landing_page, 4 AS step_order, 'Step 4 - Purchase Complete' AS funnel_step, count_if(s4) AS users FROM flags GROUP BY landing_page
), present AS (
  SELECT *, first_value(users) OVER (PARTITION BY landing_page ORDER BY step_order) AS top,
            lead(users) OVER (PARTITION BY landing_page ORDER BY step_order) AS next_users
  FROM cells WHERE users > 0
)
SELECT landing_page, funnel_step, CAST(step_order AS BIGINT) AS step_order, CAST(users AS BIGINT) AS users,
       CAST(CASE WHEN top <> 0 THEN sign(users) * ((20000 * abs(CAST(users AS HUGEINT)) + CAST(top AS HUGEINT)) // (2 * CAST(top AS HUGEINT))) END AS DOUBLE) / 100 AS pct_of_page_top, CAST(CASE WHEN users <> 0 THEN sign(users - next_users) * ((20000 * abs(CAST(users - next_users AS HUGEINT)) + CAST(users AS HUGEINT)) // (2 * CAST(users AS HUGEINT))) END AS DOUBLE) / 100 AS dropoff_rate
FROM present
ORDER BY landing_page NULLS LAST, step_order
