-- Wilson intervals of each segment's share of buying visits.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), segments AS (
  SELECT 'device' AS dimension, device.deviceCategory AS segment, coalesce(totals.transactions >= 1, false) AS b FROM visits
  UNION ALL SELECT 'medium', trafficSource.medium, coalesce(totals.transactions >= 1, false) FROM visits
  UNION ALL SELECT 'country', geoNetwork.country, coalesce(totals.transactions >= 1, false) FROM visits
), counted AS (
  SELECT dimension, segment, count(*) AS n, CAST(count_if(b) AS BIGINT) AS x, count_if(b) / count(*) AS p FROM segments GROUP BY 1, 2
), bounds AS (
  SELECT *, (p + 1.9208 / n) / (1 + 3.8416 / n) AS middle, 1.96 * sqrt(p * (1 - p) / n + 0.9604 / n / n) / (1 + 3.8416 / n) AS spread,
         round(100 * sum(x) OVER (PARTITION BY dimension) / sum(n) OVER (PARTITION BY dimension), 2) AS store_pct FROM counted
), rounded AS (
  SELECT *, greatest(round(100 * (middle - spread), 2), 0) AS low_pct, least(round(100 * (middle + spread), 2), 100) AS high_pct FROM bounds
)
SELECT dimension, segment, n AS visits, x AS buying_visits, low_pct, high_pct, store_pct,
       CASE WHEN low_pct > store_pct THEN 'better' WHEN high_pct < store_pct THEN 'worse' ELSE 'unclear' END AS verdict
FROM rounded
