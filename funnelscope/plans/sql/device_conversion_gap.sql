-- Benchmark device_type conversion over each device_type's conversion.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT device.deviceCategory AS device_type, (CASE WHEN count(*) <> 0 THEN sign(sum(coalesce(totals.transactions, 0))) * ((20000 * abs(CAST(sum(coalesce(totals.transactions, 0)) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) END) AS c
           FROM web_sessions GROUP BY 1),
b AS (SELECT *, max(CASE WHEN device_type = 'desktop' THEN c END) OVER () AS bc FROM t)
SELECT device_type, CAST(c AS DOUBLE) / 100 AS conversion_rate_pct, CAST(CASE WHEN c <> 0 THEN sign(bc) * ((200 * abs(CAST(bc AS HUGEINT)) + CAST(c AS HUGEINT)) // (2 * CAST(c AS HUGEINT))) END AS DOUBLE) / 100 AS gap_ratio
FROM b
ORDER BY device_type NULLS LAST
