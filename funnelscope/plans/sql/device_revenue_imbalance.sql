-- Session share against revenue share per device_type.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT device.deviceCategory AS device_type, count(*) AS n, sum(coalesce(totals.transactionRevenue, 0)) AS rev
           FROM web_sessions GROUP BY 1),
a AS (SELECT *, sum(n) OVER () AS all_n, sum(rev) OVER () AS all_rev FROM t)
SELECT device_type, CAST(CASE WHEN all_n <> 0 THEN sign(n) * ((20000 * abs(CAST(n AS HUGEINT)) + CAST(all_n AS HUGEINT)) // (2 * CAST(all_n AS HUGEINT))) END AS DOUBLE) / 100 AS session_share_pct, CAST(CASE WHEN all_rev <> 0 THEN sign(rev) * ((20000 * abs(CAST(rev AS HUGEINT)) + CAST(all_rev AS HUGEINT)) // (2 * CAST(all_rev AS HUGEINT))) END AS DOUBLE) / 100 AS revenue_share_pct,
       CAST(CASE WHEN CAST(all_n AS HUGEINT) * CAST(rev AS HUGEINT) <> 0 THEN sign(CAST(n AS HUGEINT) * CAST(all_rev AS HUGEINT)) * ((200 * abs(CAST(CAST(n AS HUGEINT) * CAST(all_rev AS HUGEINT) AS HUGEINT)) + CAST(CAST(all_n AS HUGEINT) * CAST(rev AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST(all_n AS HUGEINT) * CAST(rev AS HUGEINT) AS HUGEINT))) END AS DOUBLE) / 100 AS imbalance_ratio
FROM a
ORDER BY device_type NULLS LAST
