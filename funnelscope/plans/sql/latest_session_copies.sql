-- Newest copy of each visit.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT * FROM web_sessions
QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1
