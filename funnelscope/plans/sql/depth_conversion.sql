-- All session measures per session depth bucket of totals.pageviews: 1, 2-3, 4-7, 8-15, 16-31, 32+
-- (0 below one pageview, NULL when not recorded).
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT CAST(CASE WHEN totals.pageviews < 1 THEN 0 WHEN totals.pageviews >= 32 THEN 32 WHEN totals.pageviews >= 16 THEN 16
                            WHEN totals.pageviews >= 8 THEN 8 WHEN totals.pageviews >= 4 THEN 4 WHEN totals.pageviews >= 2 THEN 2
                            WHEN totals.pageviews >= 1 THEN 1 END AS INTEGER) AS min_pageviews,
                  count(*) AS n, count(DISTINCT fullVisitorId) AS users, sum(coalesce(totals.transactions, 0)) AS tx,
                  sum(totals.transactionRevenue) AS rev
           FROM web_sessions GROUP BY 1)
SELECT min_pageviews,
       CASE min_pageviews WHEN 0 THEN '0' WHEN 1 THEN '1' WHEN 2 THEN '2-3' WHEN 4 THEN '4-7' WHEN 8 THEN '8-15'
                          WHEN 16 THEN '16-31' WHEN 32 THEN '32+' END AS depth,
       CAST(n AS BIGINT) AS total_sessions, CAST(users AS BIGINT) AS unique_users,
       CAST(tx AS BIGINT) AS transactions, CAST(CASE WHEN n <> 0 THEN sign(tx) * ((20000 * abs(CAST(tx AS HUGEINT)) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + 10000) // 20000) AS DOUBLE) / 100 AS revenue_usd, CAST((CASE WHEN tx <> 0 THEN sign(rev) * ((2 * abs(CAST(rev AS HUGEINT)) + CAST(tx AS HUGEINT) * 10000) // (2 * CAST(tx AS HUGEINT) * 10000)) END) AS DOUBLE) / 100 AS aov_usd
FROM t
ORDER BY min_pageviews NULLS LAST
