-- Size and date span of the session data.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT CAST(count(*) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS unique_users,
       min(date) AS earliest_date,
       max(date) AS latest_date
FROM web_sessions
