-- Pairs of products bought in the same visit.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), lines AS (
  SELECT *, CASE action_type WHEN '3' THEN 1 WHEN '4' THEN -1 ELSE 0 END * coalesce(quantity, 0) AS units
  FROM product_hits QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), bought AS (
  SELECT visitId, sku FROM lines JOIN visits USING (visitId) WHERE sku IS NOT NULL AND totals.transactions >= 1 GROUP BY 1, 2 HAVING sum(units) > 0
), single AS (SELECT sku, count(*) AS n FROM bought GROUP BY 1), pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n FROM bought a JOIN bought b ON a.visitId = b.visitId AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, p.n AS purchases_together, CAST((20000 * p.n + a.n) // (2 * a.n) AS DOUBLE) / 100 AS pct_of_a,
       CAST((20000 * p.n + b.n) // (2 * b.n) AS DOUBLE) / 100 AS pct_of_b,
       CAST((200 * p.n * (SELECT count(DISTINCT visitId) FROM bought) + a.n * b.n) // (2 * a.n * b.n) AS DOUBLE) / 100 AS lift
FROM pairs p JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
