-- Number and value of baskets per device and outcome.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), lines AS (
  SELECT *, CASE action_type WHEN '3' THEN 1 WHEN '4' THEN -1 ELSE 0 END * coalesce(quantity, 0) AS units
  FROM product_hits QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), baskets AS (
  SELECT visitId, sum(units * coalesce(price, 0)) AS micros FROM lines GROUP BY 1 HAVING sum(units) > 0
), described AS (
  SELECT device.deviceCategory AS device_type, CAST(micros AS HUGEINT) AS micros,
         CASE WHEN totals.transactions >= 1 THEN 'bought'
              WHEN len([h FOR h IN hits IF h.eCommerceAction.action_type = '5']) > 0 THEN 'left at checkout' ELSE 'left in basket' END AS outcome
  FROM baskets JOIN visits USING (visitId)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_type, outcome ORDER BY micros) AS r, count(*) OVER (PARTITION BY device_type, outcome) AS n FROM described
), summed AS (
  SELECT device_type, outcome, count(*) AS n, CAST(sum(micros) AS HUGEINT) AS total, CAST(sum(micros) FILTER (r = (n + 1) // 2) + sum(micros) FILTER (r = n // 2 + 1) AS HUGEINT) AS middle
  FROM ranked GROUP BY 1, 2
)
SELECT device_type, outcome, n AS baskets, CAST(sign(total) * ((abs(total) + 5000) // 10000) AS DOUBLE) / 100 AS total_value_usd,
       CAST(sign(total) * ((2 * abs(total) + 10000 * n) // (20000 * n)) AS DOUBLE) / 100 AS avg_value_usd,
       CAST(sign(middle) * ((abs(middle) + 10000) // 20000) AS DOUBLE) / 100 AS median_value_usd
FROM summed
