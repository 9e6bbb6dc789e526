-- All session measures per landing page: the path of the visit's lowest-numbered hit
-- (unnumbered hits skipped; on a tie the smallest path, NULL path last).
-- DuckDB over the tables registered as views under their names; all sessions.
WITH landed AS (SELECT *, (SELECT min(h.page.pagePath) FROM (SELECT unnest(hits) AS h) u
                           WHERE h.hitNumber = (SELECT min(g.hitNumber) FROM (SELECT unnest(hits) AS g) v)) AS landing_page
                FROM web_sessions),
t AS (SELECT landing_page, count(*) AS n, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
             sum(totals.transactionRevenue) AS rev
      FROM landed GROUP BY 1)
SELECT landing_page, CAST(n AS BIGINT) AS total_sessions, CAST(users AS BIGINT) AS unique_users,
       CAST(tx AS BIGINT) AS transactions, CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd, CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd
FROM t
ORDER BY total_sessions DESC, landing_page NULLS LAST
