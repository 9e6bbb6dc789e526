-- Each country's share of sessions and of revenue.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT geoNetwork.country AS country, count(*) AS n, sum(coalesce(totals.transactionRevenue, 0)) AS rev
           FROM web_sessions GROUP BY 1),
a AS (SELECT *, sum(n) OVER () AS all_n, sum(rev) OVER () AS all_rev FROM t)
SELECT country, CAST(CASE WHEN all_n <> 0 THEN sign(n) * ((20000 * abs(CAST(n AS HUGEINT)) + CAST(all_n AS HUGEINT)) // (2 * CAST(all_n AS HUGEINT))) END AS DOUBLE) / 100 AS session_share_pct, CAST(CASE WHEN all_rev <> 0 THEN sign(rev) * ((20000 * abs(CAST(rev AS HUGEINT)) + CAST(all_rev AS HUGEINT)) // (2 * CAST(all_rev AS HUGEINT))) END AS DOUBLE) / 100 AS revenue_share_pct
FROM a
ORDER BY revenue_share_pct DESC NULLS LAST, country NULLS LAST
