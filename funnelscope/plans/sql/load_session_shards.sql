-- The stored session table holds every input row unchanged.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT * FROM web_sessions
