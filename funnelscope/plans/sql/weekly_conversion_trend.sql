-- Weekly conversion, revenue and order value; each ISO week keyed by its Monday as yyyyMMdd.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH s AS (
  SELECT strftime(date_trunc('week', try_strptime(date, '%Y%m%d')), '%Y%m%d') AS week_start, fullVisitorId, totals
  FROM web_sessions
), t AS (SELECT week_start, count(*) AS n, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
                sum(totals.transactionRevenue) AS rev
         FROM s GROUP BY 1)
SELECT week_start, CAST(n AS BIGINT) AS total_sessions, CAST(users AS BIGINT) AS unique_users,
       CAST(tx AS BIGINT) AS total_transactions, CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS total_revenue_usd, CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd
FROM t
ORDER BY week_start NULLS LAST
