-- Occurrences of each e-commerce action code.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH h AS (
  SELECT row_number() OVER () AS sid, fullVisitorId AS v, coalesce(totals.transactions >= 1, false) AS bought,
         list_transform(hits, lambda x: x.eCommerceAction.action_type) AS codes
  FROM web_sessions
), e AS (SELECT sid, v, bought, unnest(codes) AS action_type FROM h)
SELECT action_type, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT sid) AS BIGINT) AS sessions,
       CAST(count(DISTINCT v) AS BIGINT) AS users, CAST(count(DISTINCT CASE WHEN bought THEN v END) AS BIGINT) AS buyer_users
FROM e
GROUP BY action_type
ORDER BY action_type NULLS LAST
