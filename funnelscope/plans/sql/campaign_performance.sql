-- All session measures per campaign name, exactly as exported.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT trafficSource.campaign AS campaign, count(*) AS n, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
                  sum(totals.transactionRevenue) AS rev
           FROM web_sessions GROUP BY 1)
SELECT campaign, CAST(n AS BIGINT) AS total_sessions, CAST(users AS BIGINT) AS unique_users,
       CAST(tx AS BIGINT) AS transactions, CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd, CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd
FROM t
ORDER BY campaign NULLS LAST
