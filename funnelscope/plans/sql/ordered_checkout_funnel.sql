-- Visitors who took the purchase steps in order, beside all who took each step.
-- DuckDB over the tables registered as views under their names.
WITH rows AS (SELECT *, epoch_us(visitStartTime) AS began FROM web_sessions WHERE fullVisitorId IS NOT NULL), hit AS (
  SELECT fullVisitorId AS v, h.eCommerceAction.action_type AS a, began + h.time * 1000 AS t FROM (SELECT *, unnest(hits) AS h FROM rows)
), bought AS (
  SELECT fullVisitorId AS v, began + coalesce(list_max([h.time FOR h IN hits]), 0) * 1000 AS t FROM rows WHERE totals.transactions >= 1
), one AS (SELECT v, min(t) AS t FROM hit WHERE a = '2' GROUP BY 1 HAVING min(t) IS NOT NULL),
two AS (SELECT v, min(hit.t) AS t FROM hit JOIN one USING (v) WHERE a = '3' AND hit.t >= one.t GROUP BY 1),
three AS (SELECT v, min(hit.t) AS t FROM hit JOIN two USING (v) WHERE a = '5' AND hit.t >= two.t GROUP BY 1),
steps AS (
  SELECT 1 AS step_order, 'Step 1 - Product View' AS funnel_step, (SELECT count(*) FROM one) AS users, (SELECT count(DISTINCT v) FROM hit WHERE a = '2') AS every
  UNION ALL SELECT 2, 'Step 2 - Add to Cart', (SELECT count(*) FROM two), (SELECT count(DISTINCT v) FROM hit WHERE a = '3')
  UNION ALL SELECT 3, 'Step 3 - Checkout Started', (SELECT count(*) FROM three), (SELECT count(DISTINCT v) FROM hit WHERE a = '5')
  UNION ALL SELECT 4, 'Step 4 - Purchase Complete', (SELECT count(DISTINCT v) FROM bought JOIN three USING (v) WHERE bought.t >= three.t), (SELECT count(DISTINCT v) FROM bought)
), compared AS (
  SELECT *, first_value(users) OVER (ORDER BY step_order) AS top, users - lead(users) OVER (ORDER BY step_order) AS lost FROM steps
)
SELECT CAST(step_order AS BIGINT) AS step_order, funnel_step, users, CAST(CASE WHEN top > 0 THEN (20000 * users + top) // (2 * top) END AS DOUBLE) / 100 AS pct_of_top,
       CAST(CASE WHEN users > 0 THEN (20000 * lost + users) // (2 * users) END AS DOUBLE) / 100 AS dropoff_rate, every AS any_order_users
FROM compared ORDER BY step_order
