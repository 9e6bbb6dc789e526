-- Conversion per traffic medium.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT trafficSource.medium AS traffic_medium, count(*) AS n, sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev
           FROM web_sessions GROUP BY 1 )
SELECT traffic_medium, CAST(n AS BIGINT) AS total_sessions, CAST(tx AS BIGINT) AS transactions,
       CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct
FROM t
ORDER BY n DESC, traffic_medium NULLS LAST
