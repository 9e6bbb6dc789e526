-- Each country value's share of all sessions.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH t AS (SELECT geoNetwork.country AS country, count(*) AS n FROM web_sessions GROUP BY 1)
SELECT country, CAST(n AS BIGINT) AS total_sessions,
       CAST(CASE WHEN sum(n) OVER () <> 0 THEN sign(n) * ((20000 * abs(CAST(n AS HUGEINT)) + CAST(sum(n) OVER () AS HUGEINT)) // (2 * CAST(sum(n) OVER () AS HUGEINT))) END AS DOUBLE) / 100 AS percentage
FROM t
ORDER BY n DESC, country NULLS LAST
