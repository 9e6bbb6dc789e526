-- Visitors who bought (a visit with totals.transactions >= 1), those who bought in two or more
-- visits, the repeat share r2(100 * repeat / purchasers), purchase visits, and visits per purchaser.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH v AS (SELECT fullVisitorId, count(*) FILTER (WHERE totals.transactions >= 1) AS buys
           FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) FILTER (WHERE buys >= 1) AS p, count(*) FILTER (WHERE buys >= 2) AS r, coalesce(sum(buys), 0) AS b FROM v)
SELECT CAST(p AS BIGINT) AS purchasers, CAST(r AS BIGINT) AS repeat_purchasers,
       CAST(CASE WHEN p <> 0 THEN (20000 * CAST(r AS HUGEINT) + p) // (2 * CAST(p AS HUGEINT)) END AS DOUBLE) / 100 AS repeat_rate_pct,
       CAST(b AS BIGINT) AS purchase_visits,
       CAST(CASE WHEN p <> 0 THEN (200 * CAST(b AS HUGEINT) + p) // (2 * CAST(p AS HUGEINT)) END AS DOUBLE) / 100 AS visits_per_purchaser
FROM t
