-- Parts of the change in conversion from the first to the second half of 2024, per segment.
-- DuckDB over the tables registered as views under their names.
WITH sessions AS (
  SELECT date <= '20240630' AS early, coalesce(totals.transactions, 0) AS t, device.deviceCategory AS device,
    trafficSource.medium AS medium, geoNetwork.country AS country
  FROM web_sessions WHERE date BETWEEN '20240101' AND '20241231'
    AND (date <= '20240630' OR date >= '20240701')
), store AS (
  SELECT count_if(early) AS n0, count_if(NOT early) AS n1, sum(CASE WHEN early THEN t END) AS t0, sum(CASE WHEN NOT early THEN t END) AS t1
  FROM sessions
), segments AS (
  SELECT 'device' AS dimension, device AS segment, early, t FROM sessions
  UNION ALL SELECT 'medium', medium, early, t FROM sessions
  UNION ALL SELECT 'country', country, early, t FROM sessions
), counts AS (
  SELECT dimension, segment, count_if(early) AS s0, count_if(NOT early) AS s1,
    coalesce(sum(CASE WHEN early THEN t END), 0) AS b0, coalesce(sum(CASE WHEN NOT early THEN t END), 0) AS b1
  FROM segments GROUP BY 1, 2
), rates AS (
  SELECT dimension, segment, s0 / n0 AS share_before, s1 / n1 AS share_after,
    CASE WHEN s0 > 0 THEN 100 * b0 / s0 ELSE 100 * b1 / s1 END AS rate_before,
    CASE WHEN s1 > 0 THEN 100 * b1 / s1 ELSE 100 * b0 / s0 END AS rate_after, (100 * t0 / n0 + 100 * t1 / n1) / 2 AS store
  FROM counts, store WHERE n0 > 0 AND n1 > 0
)
SELECT dimension, segment, share_before, share_after, rate_before, rate_after,
  (share_after - share_before) * ((rate_before + rate_after) / 2 - store) AS mix_effect,
  (rate_after - rate_before) * ((share_before + share_after) / 2) AS rate_effect
FROM rates
