-- Conversion and revenue per country with more than 200 sessions.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT geoNetwork.country AS country, count(*) AS n, sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev
           FROM web_sessions GROUP BY 1 HAVING count(*) > 200)
SELECT country, CAST(n AS BIGINT) AS total_sessions, CAST(tx AS BIGINT) AS transactions,
       CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct, CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd
FROM t
ORDER BY revenue_usd DESC NULLS LAST, country NULLS LAST
