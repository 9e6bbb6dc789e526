-- Daily sessions, transactions, conversion and revenue over all rows read.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT date, count(*) AS n, sum(coalesce(totals.transactions, 0)) AS tx, sum(totals.transactionRevenue) AS rev FROM web_sessions GROUP BY 1)
SELECT date, CAST(n AS BIGINT) AS total_sessions, CAST(tx AS BIGINT) AS total_transactions,
       CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct, CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS total_revenue_usd
FROM t
ORDER BY date
