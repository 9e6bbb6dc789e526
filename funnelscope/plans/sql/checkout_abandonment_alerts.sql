WITH arrived AS (
  SELECT fullVisitorId, visitId, visitStartTime, exported_at, coalesce(totals.transactions >= 1, false) AS bought,
    coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '5')) > 0, false) AS checkout
  FROM web_sessions WHERE fullVisitorId IS NOT NULL
), first_checkouts AS (
  SELECT fullVisitorId, visitId, arg_min(visitStartTime, exported_at) AS visitStartTime,
    min(exported_at) + INTERVAL 24 HOUR AS alert_at
  FROM arrived WHERE checkout GROUP BY ALL
)
SELECT * FROM first_checkouts AS c
WHERE alert_at < (SELECT max(exported_at) FROM web_sessions) AND NOT EXISTS (
  SELECT 1 FROM arrived AS p
  WHERE p.bought AND p.fullVisitorId = c.fullVisitorId AND p.visitStartTime >= c.visitStartTime AND p.exported_at <= c.alert_at
)
