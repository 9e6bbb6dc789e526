-- Visitors of each starting month in later months.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), monthly AS (
  SELECT fullVisitorId AS v, left(date, 6) AS m, bool_or(coalesce(totals.transactions >= 1, false)) AS bought, sum(totals.transactionRevenue) AS micros
  FROM visits WHERE fullVisitorId IS NOT NULL GROUP BY 1, 2
), cohorts AS (SELECT *, min(m) OVER (PARTITION BY v) AS c FROM monthly), counted AS (
  SELECT c, datediff('month', strptime(c, '%Y%m'), strptime(m, '%Y%m')) AS later, count(*) AS visitors, count_if(bought) AS buyers, sum(micros) AS micros
  FROM cohorts GROUP BY 1, 2
), sized AS (SELECT *, max(CASE WHEN later = 0 THEN visitors END) OVER (PARTITION BY c) AS size FROM counted)
SELECT c AS cohort_month, later AS months_later, visitors, CAST(CASE WHEN size <> 0 THEN sign(visitors) * ((20000 * abs(CAST(visitors AS HUGEINT)) + CAST(size AS HUGEINT)) // (2 * CAST(size AS HUGEINT))) END AS DOUBLE) / 100 AS retention_pct,
       CAST(buyers AS BIGINT) AS buyers, CAST(sign(micros) * ((abs(CAST(micros AS HUGEINT)) + 5000) // 10000) AS DOUBLE) / 100 AS revenue_usd
FROM sized
