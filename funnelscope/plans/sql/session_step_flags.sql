-- One row per session with step flags and totals.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT visitId, fullVisitorId, date, device.deviceCategory AS device_type, trafficSource.medium AS traffic_medium,
       geoNetwork.country AS country, coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '2'), false) AS has_view, coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '3'), false) AS has_cart, coalesce(list_contains(list_transform(hits, lambda h: h.eCommerceAction.action_type), '5'), false) AS has_checkout,
       coalesce(totals.transactions >= 1, false) AS purchased, CAST(coalesce(totals.transactions, 0) AS BIGINT) AS transactions, totals.transactionRevenue AS revenue_micros
FROM web_sessions
