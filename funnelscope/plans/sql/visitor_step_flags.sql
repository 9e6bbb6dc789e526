-- One row per visitor with step flags and totals.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT fullVisitorId, CAST(count(*) AS BIGINT) AS sessions, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false)) AS viewed, bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false)) AS carted,
       bool_or(coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false)) AS checked_out, bool_or(coalesce(totals.transactions >= 1, false)) AS purchased, CAST(sum(coalesce(totals.transactions, 0)) AS BIGINT) AS transactions,
       CAST(sum(totals.transactionRevenue) AS BIGINT) AS revenue_micros
FROM web_sessions WHERE fullVisitorId IS NOT NULL
GROUP BY fullVisitorId
