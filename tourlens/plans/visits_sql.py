"""Reference SQL (DuckDB dialect) for the reports over the page log: one subquery per fact."""

BOOKING_PATHS_SQL = """
WITH pages AS (
  SELECT DISTINCT sessionid, pagetype, productid, vtime FROM page_visits WHERE productid IS NOT NULL
),
details AS (SELECT * FROM pages WHERE pagetype = 'detail'),
viewed AS (
  SELECT o.sessionid, o.vtime, o.productid,
         arg_max(d.productid, (d.vtime, d.productid)) AS last_viewed,
         count(d.productid) AS detail_views, count(DISTINCT d.productid) AS products_viewed
  FROM pages o LEFT JOIN details d ON d.sessionid = o.sessionid AND d.vtime < o.vtime
  WHERE o.pagetype = 'order'
  GROUP BY o.sessionid, o.vtime, o.productid
)
SELECT v.*,
  CAST(EXISTS (SELECT 1 FROM pages p WHERE p.pagetype = 'pay' AND p.sessionid = v.sessionid
               AND p.productid = v.productid AND p.vtime >= v.vtime) AS INTEGER) AS paid,
  (SELECT min(p.referrer) FROM page_visits p WHERE p.sessionid = v.sessionid
   AND p.vtime = (SELECT min(q.vtime) FROM page_visits q WHERE q.sessionid = v.sessionid)) AS channel
FROM viewed v"""


CHANNEL_ATTRIBUTION_SQL = """
WITH known AS (SELECT unnest(['direct', 'seo', 'ad', 'wechat', 'push']) AS channel),
starts AS (
  SELECT sessionid, min(vtime) AS start, max(uid) FILTER (WHERE uid <> '') AS uid FROM page_visits GROUP BY sessionid
),
sessions AS (
  SELECT s.*, coalesce((SELECT min(v.referrer) FROM page_visits v WHERE v.sessionid = s.sessionid AND v.vtime = s.start
                        AND v.referrer IN (SELECT channel FROM known)), 'unknown') AS channel
  FROM starts s WHERE s.uid IS NOT NULL
),
payments AS (
  SELECT row_number() OVER () AS payment, s.* FROM sessions s
  JOIN (SELECT DISTINCT sessionid, productid FROM page_visits WHERE pagetype = 'pay') p ON p.sessionid = s.sessionid
),
journeys AS (
  SELECT p.payment, s.channel, s.sessionid = p.sessionid AS paying,
         row_number() OVER (PARTITION BY p.payment ORDER BY s.start, s.sessionid) AS place,
         count(*) OVER (PARTITION BY p.payment) AS size
  FROM payments p JOIN sessions s ON s.uid = p.uid AND (s.sessionid = p.sessionid
    OR s.start < p.start AND CAST(s.start AS DATE) >= CAST(p.start AS DATE) - 6)
)
SELECT channel, count(*) FILTER (WHERE place = 1) AS first_touch, count(*) FILTER (WHERE paying) AS last_touch,
       sum(1.0::DOUBLE / size) AS even_credit
FROM journeys GROUP BY channel"""
