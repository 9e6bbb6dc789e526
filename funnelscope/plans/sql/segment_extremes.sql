-- Best and worst converting device and medium pair above 200 sessions.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT device.deviceCategory AS device_type, trafficSource.medium AS traffic_medium,
                  CAST(CASE WHEN count(*) <> 0 THEN sign(sum(coalesce(totals.transactions, 0))) * ((20000 * abs(CAST(sum(coalesce(totals.transactions, 0)) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) END AS DOUBLE) / 100 AS conversion_rate_pct
           FROM web_sessions GROUP BY 1, 2 HAVING count(*) > 200),
r AS (SELECT *, row_number() OVER (ORDER BY conversion_rate_pct DESC NULLS LAST, device_type NULLS LAST, traffic_medium NULLS LAST) AS b,
               row_number() OVER (ORDER BY conversion_rate_pct ASC NULLS LAST, device_type NULLS LAST, traffic_medium NULLS LAST) AS w
      FROM t)
SELECT 'best' AS extreme, device_type, traffic_medium, conversion_rate_pct FROM r WHERE b = 1
UNION ALL
SELECT 'worst', device_type, traffic_medium, conversion_rate_pct FROM r WHERE w = 1
ORDER BY extreme
