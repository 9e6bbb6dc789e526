-- Product lines that can't be matched or valued, with the reasons.
-- DuckDB over the tables registered as views under their names.
WITH lines AS (SELECT * FROM product_hits QUALIFY row_number() OVER (PARTITION BY line_id) = 1), newest AS (
  SELECT visitId AS v, hits FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1
), known AS (
  SELECT DISTINCT v, h.hitNumber AS n, h.eCommerceAction.action_type AS a FROM (SELECT v, unnest(hits) AS h FROM newest)
), checked AS (
  SELECT lines.*, list_filter([
    CASE WHEN newest.v IS NULL THEN 'unknown visit' END,
    CASE WHEN newest.v IS NOT NULL AND known.v IS NULL THEN 'unknown hit' END,
    CASE WHEN sku IS NULL THEN 'no sku' END,
    CASE WHEN sku IS NOT NULL AND sku NOT IN (SELECT p.sku FROM products AS p) THEN 'unknown sku' END,
    CASE WHEN price IS NULL THEN 'no price' END,
    CASE WHEN quantity IS NULL AND action_type IN ('3', '4') THEN 'no quantity' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM lines LEFT JOIN newest ON visitId = newest.v LEFT JOIN known ON visitId = known.v AND hitNumber = n AND action_type = a
)
SELECT * FROM checked WHERE len(reasons) > 0
