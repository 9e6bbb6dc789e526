-- Countries with more than 500 sessions and no transaction.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT geoNetwork.country AS country, CAST(count(*) AS BIGINT) AS total_sessions
FROM web_sessions
GROUP BY 1
HAVING count(*) > 500 AND sum(coalesce(totals.transactions, 0)) = 0
ORDER BY total_sessions DESC, country NULLS LAST
