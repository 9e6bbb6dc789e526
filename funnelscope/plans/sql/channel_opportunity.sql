-- Value of affiliate traffic completing at the (none) medium's rate.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH s AS (
  SELECT fullVisitorId AS v, device.deviceCategory AS device, trafficSource.medium AS medium,
         coalesce(totals.transactions, 0) AS tx, totals.transactionRevenue AS rev,
         coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false) AS viewed, coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false) AS checkout, coalesce(totals.transactions >= 1, false) AS bought
  FROM web_sessions
), overall AS (
  SELECT (CASE WHEN sum(tx) <> 0 THEN sign(sum(rev)) * ((2 * abs(CAST(sum(rev) AS HUGEINT)) + CAST(sum(tx) AS HUGEINT) * 10000) // (2 * CAST(sum(tx) AS HUGEINT) * 10000)) END) AS aov_c,
         count(DISTINCT CASE WHEN checkout THEN v END) - count(DISTINCT CASE WHEN bought THEN v END) AS abandon
  FROM s
), med AS (
  SELECT medium, count(*) AS sessions, count(DISTINCT CASE WHEN viewed THEN v END) AS viewers,
         count(DISTINCT CASE WHEN bought THEN v END) AS purchasers
  FROM s GROUP BY medium
), dev AS (
  SELECT device, count(DISTINCT v) AS users, sum(tx) AS tx, sum(rev) AS rev FROM s GROUP BY device
), vals AS (
  SELECT a.opportunity, a.recommendation,
         CASE a.dimension WHEN 'checkout' THEN o.abandon WHEN 'medium' THEN coalesce(ms.sessions, 0)
                          WHEN 'device' THEN coalesce(ds.users, 0) END AS users_affected,
         CASE a.dimension
           WHEN 'checkout' THEN o.abandon * o.aov_c
           WHEN 'medium' THEN (CASE WHEN ms.sessions IS NOT NULL AND (CASE WHEN mb.viewers <> 0 THEN sign(mb.purchasers) * ((20000 * abs(CAST(mb.purchasers AS HUGEINT)) + CAST(mb.viewers AS HUGEINT)) // (2 * CAST(mb.viewers AS HUGEINT))) END) IS NOT NULL AND ms.purchasers IS NOT NULL AND o.aov_c IS NOT NULL THEN sign(greatest(CAST(ms.sessions AS HUGEINT) * (CASE WHEN mb.viewers <> 0 THEN sign(mb.purchasers) * ((20000 * abs(CAST(mb.purchasers AS HUGEINT)) + CAST(mb.viewers AS HUGEINT)) // (2 * CAST(mb.viewers AS HUGEINT))) END) - 10000 * CAST(ms.purchasers AS HUGEINT), 0) * o.aov_c) * ((2 * abs(greatest(CAST(ms.sessions AS HUGEINT) * (CASE WHEN mb.viewers <> 0 THEN sign(mb.purchasers) * ((20000 * abs(CAST(mb.purchasers AS HUGEINT)) + CAST(mb.viewers AS HUGEINT)) // (2 * CAST(mb.viewers AS HUGEINT))) END) - 10000 * CAST(ms.purchasers AS HUGEINT), 0) * o.aov_c) + 10000) // 20000) END)
           WHEN 'device' THEN (CASE WHEN ds.users IS NOT NULL AND (CASE WHEN db.users <> 0 THEN sign(db.tx) * ((20000 * abs(CAST(db.tx AS HUGEINT)) + CAST(db.users AS HUGEINT)) // (2 * CAST(db.users AS HUGEINT))) END) IS NOT NULL AND ds.tx IS NOT NULL AND (CASE WHEN ds.tx <> 0 THEN sign(ds.rev) * ((2 * abs(CAST(ds.rev AS HUGEINT)) + CAST(ds.tx AS HUGEINT) * 10000) // (2 * CAST(ds.tx AS HUGEINT) * 10000)) END) IS NOT NULL THEN sign(greatest(CAST(ds.users AS HUGEINT) * (CASE WHEN db.users <> 0 THEN sign(db.tx) * ((20000 * abs(CAST(db.tx AS HUGEINT)) + CAST(db.users AS HUGEINT)) // (2 * CAST(db.users AS HUGEINT))) END) - 10000 * CAST(ds.tx AS HUGEINT), 0) * (CASE WHEN ds.tx <> 0 THEN sign(ds.rev) * ((2 * abs(CAST(ds.rev AS HUGEINT)) + CAST(ds.tx AS HUGEINT) * 10000) // (2 * CAST(ds.tx AS HUGEINT) * 10000)) END)) * ((2 * abs(greatest(CAST(ds.users AS HUGEINT) * (CASE WHEN db.users <> 0 THEN sign(db.tx) * ((20000 * abs(CAST(db.tx AS HUGEINT)) + CAST(db.users AS HUGEINT)) // (2 * CAST(db.users AS HUGEINT))) END) - 10000 * CAST(ds.tx AS HUGEINT), 0) * (CASE WHEN ds.tx <> 0 THEN sign(ds.rev) * ((2 * abs(CAST(ds.rev AS HUGEINT)) + CAST(ds.tx AS HUGEINT) * 10000) // (2 * CAST(ds.tx AS HUGEINT) * 10000)) END)) + 10000) // 20000) END)
         END AS value_c
  FROM (SELECT 'x' AS opportunity, 'medium' AS dimension, 'affiliate' AS segment, '(none)' AS benchmark, NULL AS recommendation) a CROSS JOIN overall o
  LEFT JOIN med ms ON a.dimension = 'medium' AND ms.medium IS NOT DISTINCT FROM a.segment
  LEFT JOIN med mb ON a.dimension = 'medium' AND mb.medium IS NOT DISTINCT FROM a.benchmark
  LEFT JOIN dev ds ON a.dimension = 'device' AND ds.device IS NOT DISTINCT FROM a.segment
  LEFT JOIN dev db ON a.dimension = 'device' AND db.device IS NOT DISTINCT FROM a.benchmark
)
SELECT CAST(users_affected AS BIGINT) AS users_affected, CAST(value_c AS DOUBLE) / 100 AS revenue_opportunity_usd FROM vals
