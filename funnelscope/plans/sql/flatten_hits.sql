-- One row per hit with its session's identifying columns.
-- DuckDB over the tables registered as views under their names; all sessions.
SELECT visitId, fullVisitorId, date, device_type, traffic_medium, country,
       hit.hitNumber AS hitNumber, hit."time" AS "time", hit."type" AS "type",
       hit.page.pagePath AS page_path, hit.eCommerceAction.action_type AS action_type
FROM (SELECT visitId, fullVisitorId, date, device.deviceCategory AS device_type,
             trafficSource.medium AS traffic_medium, geoNetwork.country AS country, unnest(hits) AS hit
      FROM web_sessions)
