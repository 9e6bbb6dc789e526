-- What each day's delivery adds and which published days it changes.
-- DuckDB over the tables registered as views under their names.
WITH rows AS (
  SELECT visitId, date, strftime(to_timestamp(epoch(exported_at)) AT TIME ZONE 'UTC', '%Y%m%d') AS d FROM web_sessions
), marked AS (
  SELECT *, min(d) OVER (PARTITION BY visitId) AS visit_first, min(d) OVER (PARTITION BY date) AS date_first FROM rows
)
SELECT d AS delivery_day, count(*) AS rows_delivered, count(DISTINCT CASE WHEN visit_first = d THEN visitId END) AS new_visits,
       count(DISTINCT date) AS dates_touched, count(DISTINCT CASE WHEN date_first < d THEN date END) AS dates_restated
FROM marked GROUP BY 1
