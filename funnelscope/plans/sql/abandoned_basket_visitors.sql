-- The last basket of each visitor who bought nothing in that visit or later.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), lines AS (
  SELECT *, CASE action_type WHEN '3' THEN 1 WHEN '4' THEN -1 ELSE 0 END * coalesce(quantity, 0) AS units
  FROM product_hits QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), skus AS (
  SELECT visitId, sku, sum(units * coalesce(price, 0)) AS micros FROM lines WHERE sku IS NOT NULL GROUP BY 1, 2 HAVING sum(units) > 0
), baskets AS (
  SELECT visitId, list(sku ORDER BY sku) AS skus, CAST(sum(micros) AS HUGEINT) AS micros FROM skus GROUP BY 1
), last AS (
  SELECT * FROM visits JOIN baskets USING (visitId) WHERE fullVisitorId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime DESC, visitId DESC) = 1
)
SELECT fullVisitorId, visitId, visitStartTime, coalesce(len([h FOR h IN hits IF h.eCommerceAction.action_type = '5']) > 0, false) AS reached_checkout,
       skus, CAST(sign(micros) * ((abs(micros) + 5000) // 10000) AS DOUBLE) / 100 AS basket_value_usd
FROM last WHERE NOT EXISTS (
  SELECT 1 FROM visits v WHERE v.fullVisitorId = last.fullVisitorId AND v.totals.transactions >= 1
  AND (v.visitStartTime > last.visitStartTime OR (v.visitStartTime = last.visitStartTime AND v.visitId >= last.visitId))
)
