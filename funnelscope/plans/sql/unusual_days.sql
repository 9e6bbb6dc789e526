-- Every day's measures against the median of the same weekday up to four weeks around it.
-- DuckDB over the tables registered as views under their names.
WITH dated AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, totals FROM web_sessions WHERE regexp_full_match(date, '[0-9]{8}')
), sums AS (
  SELECT day, count(*) AS n, coalesce(sum(totals.transactions), 0) AS t, coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS r
  FROM dated WHERE day IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM sums), (SELECT max(day) FROM sums), INTERVAL 1 DAY)) AS DATE) AS day
), days AS (
  SELECT day, m.measure, CAST(coalesce(CASE m.measure WHEN 'sessions' THEN n WHEN 'transactions' THEN t ELSE r END, 0) AS DOUBLE) AS value
  FROM calendar LEFT JOIN sums USING (day) CROSS JOIN (VALUES ('sessions'), ('transactions'), ('revenue')) AS m(measure)
), expected AS (
  SELECT d.day, d.measure, median(o.value) AS expected
  FROM days AS d JOIN days AS o ON d.measure = o.measure AND abs(d.day - o.day) IN (7, 14, 21, 28) GROUP BY 1, 2
), off AS (SELECT * FROM days LEFT JOIN expected USING (day, measure)), spreads AS (
  SELECT measure, CASE WHEN median(abs(value - expected)) <> 0 THEN 1.4826 * median(abs(value - expected))
    ELSE 1.2533 * avg(abs(value - expected)) END AS spread
  FROM off GROUP BY 1
)
SELECT strftime(day, '%Y%m%d') AS date, measure, value, expected,
  CASE WHEN spread <> 0 THEN (value - expected) / spread END AS score,
  coalesce(abs(CASE WHEN spread <> 0 THEN (value - expected) / spread END) > 3.5, false) AS unusual
FROM off JOIN spreads USING (measure)
