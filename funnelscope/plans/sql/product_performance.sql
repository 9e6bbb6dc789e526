-- Views, baskets, purchases, units and sales per product.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), lines AS (
  SELECT * FROM product_hits QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), baskets AS (
  SELECT sku, visitId, bool_or(action_type = '2') AS viewed, bool_or(action_type = '3') AS added,
         sum(CASE action_type WHEN '3' THEN 1 WHEN '4' THEN -1 ELSE 0 END * coalesce(quantity, 0)) AS units,
         sum(CASE action_type WHEN '3' THEN 1 WHEN '4' THEN -1 ELSE 0 END * coalesce(quantity, 0) * coalesce(price, 0)) AS micros
  FROM lines GROUP BY 1, 2
), counted AS (
  SELECT b.sku, count_if(viewed) AS v, count_if(added) AS a, count_if(units > 0 AND totals.transactions >= 1) AS n,
         coalesce(sum(units) FILTER (units > 0 AND totals.transactions >= 1), 0) AS u,
         coalesce(sum(micros) FILTER (units > 0 AND totals.transactions >= 1), 0) AS micros
  FROM baskets b LEFT JOIN visits USING (visitId) GROUP BY 1
), filled AS (
  SELECT coalesce(p.sku, c.sku) AS sku, name, category, coalesce(v, 0) AS v, coalesce(a, 0) AS a, coalesce(n, 0) AS n,
         coalesce(u, 0) AS u, coalesce(micros, 0) AS micros
  FROM products p FULL JOIN counted c ON p.sku = c.sku
)
SELECT sku, name, category, CAST(v AS BIGINT) AS view_visits, CAST(a AS BIGINT) AS basket_visits, CAST(n AS BIGINT) AS buying_visits,
       CAST(u AS BIGINT) AS units_sold, CAST(sign(micros) * ((abs(CAST(micros AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS sales_usd, CAST(CASE WHEN v <> 0 THEN sign(a) * ((20000 * abs(CAST(a AS HUGEINT)) + CAST(v AS HUGEINT)) // (2 * CAST(v AS HUGEINT))) END AS DOUBLE) / 100 AS basket_rate_pct, CAST(CASE WHEN a <> 0 THEN sign(n) * ((20000 * abs(CAST(n AS HUGEINT)) + CAST(a AS HUGEINT)) // (2 * CAST(a AS HUGEINT))) END AS DOUBLE) / 100 AS buy_rate_pct
FROM filled
