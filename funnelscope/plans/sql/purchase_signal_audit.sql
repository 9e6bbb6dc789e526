-- Buyers by purchase hit code 7 against buyers by session totals.
-- DuckDB over the tables registered as views under their names; all sessions.
WITH flags AS (
  SELECT fullVisitorId AS v, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '7'), false)) AS hit, bool_or(coalesce(totals.transactions >= 1, false)) AS bought
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY 1
)
SELECT CAST(count_if(hit) AS BIGINT) AS hit_signal_users, CAST(count_if(bought) AS BIGINT) AS transaction_users,
       CAST(count_if(hit AND bought) AS BIGINT) AS both_users
FROM flags
