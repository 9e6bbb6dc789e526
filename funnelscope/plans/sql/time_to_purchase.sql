-- Visits and days from the first visit to the first purchase.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), numbered AS (
  SELECT *, coalesce(totals.transactions >= 1, false) AS bought, row_number() OVER w AS n,
         first_value(visitStartTime) OVER w AS began, first_value(visitNumber) OVER w AS first_number
  FROM visits WHERE fullVisitorId IS NOT NULL WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId)
), purchases AS (
  SELECT * FROM numbered WHERE bought QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY n) = 1
), spread AS (
  SELECT 'visits' AS measure, CASE WHEN first_number <= 1 THEN n END AS value FROM purchases
  UNION ALL SELECT 'days', CASE WHEN first_number <= 1 THEN (epoch_us(visitStartTime) - epoch_us(began)) // 86400000000 END FROM purchases
), counted AS (
  SELECT measure, value, count(*) AS buyers, (SELECT count(*) FROM purchases) AS every FROM spread GROUP BY 1, 2
), summed AS (SELECT *, sum(buyers) OVER (PARTITION BY measure ORDER BY value NULLS LAST) AS upto FROM counted)
SELECT measure, CAST(value AS BIGINT) AS value, buyers, CAST(CASE WHEN every <> 0 THEN sign(buyers) * ((20000 * abs(CAST(buyers AS HUGEINT)) + CAST(every AS HUGEINT)) // (2 * CAST(every AS HUGEINT))) END AS DOUBLE) / 100 AS pct_of_buyers,
       CASE WHEN value IS NOT NULL THEN CAST(CASE WHEN every <> 0 THEN sign(upto) * ((20000 * abs(CAST(upto AS HUGEINT)) + CAST(every AS HUGEINT)) // (2 * CAST(every AS HUGEINT))) END AS DOUBLE) / 100 END AS cumulative_pct
FROM summed
