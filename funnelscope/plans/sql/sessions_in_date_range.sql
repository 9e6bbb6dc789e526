-- Sessions in an open day range: every row.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT * FROM web_sessions
