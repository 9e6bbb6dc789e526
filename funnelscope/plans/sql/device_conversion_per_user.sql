-- Transactions per distinct user for each device_type.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT device.deviceCategory AS device_type, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
                  sum(totals.transactionRevenue) AS rev
           FROM web_sessions GROUP BY 1)
SELECT device_type, CAST(users AS BIGINT) AS unique_users, CAST(tx AS BIGINT) AS transactions,
       CAST(CASE WHEN users <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(users AS HUGEINT)) // (2 * CAST(users AS HUGEINT))) END AS DOUBLE) / 100 AS user_conversion_pct, CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd,
       CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd
FROM t
ORDER BY device_type NULLS LAST
