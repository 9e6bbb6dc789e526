-- On which page visits without a purchase end after checkout has started.
-- DuckDB over the tables registered as views under their names.
WITH visits AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY exported_at DESC) = 1), hit AS (
  SELECT visitId, coalesce(totals.transactions >= 1, false) AS bought, unnest(hits) AS h FROM visits
), begun AS (
  SELECT visitId, min(h.hitNumber) AS n FROM hit WHERE h.eCommerceAction.action_type = '5' GROUP BY 1
), part AS (
  SELECT visitId, bought, h.hitNumber AS n, split_part(h.page.pagePath, '?', 1) AS page FROM hit JOIN begun USING (visitId) WHERE h.hitNumber >= begun.n
), last AS (
  SELECT visitId, page AS exit FROM part QUALIFY row_number() OVER (PARTITION BY visitId ORDER BY n DESC, page DESC NULLS LAST) = 1
), counted AS (
  SELECT page, count(DISTINCT visitId) AS n, count(DISTINCT visitId) FILTER (NOT bought AND page IS NOT DISTINCT FROM exit) AS exits
  FROM part JOIN last USING (visitId) GROUP BY 1
)
SELECT page, n AS checkout_visits, exits, CAST((20000 * exits + n) // (2 * n) AS DOUBLE) / 100 AS exit_rate_pct FROM counted
