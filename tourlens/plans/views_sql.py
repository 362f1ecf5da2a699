"""Reference SQL (DuckDB dialect) for the view-log reports."""

from .preference_sql import _with

_IDENT = "uid IS NOT NULL AND uid <> ''"
_SEG_FILTER = """producttype = 'L'
    AND productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')"""
_PATTERNS = ("跟团游", "私家团", "当地参团", "当地组团", "独立成团", "半自助游")

DAILY_VIEW_COUNTS_SQL = f"""
WITH keys AS (SELECT DISTINCT productid, d - 1 AS effday FROM product_daily WHERE {_SEG_FILTER})
SELECT v.d, count(*) AS views_total,
  count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> '') AS views_identified,
  count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> '' AND k.productid IS NOT NULL) AS views_segment
FROM product_views v LEFT JOIN keys k ON k.productid = v.productid AND k.effday = v.d
GROUP BY v.d"""

AGENT_VIEW_SHARE_DAILY_SQL = f"""
WITH ag AS (SELECT DISTINCT key FROM agent_flags WHERE d = DATE '2026-09-30' AND value = '1')
SELECT v.d,
  count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> '') AS identified,
  count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> '' AND a.key IS NOT NULL) AS agent_views,
  (count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> '' AND a.key IS NOT NULL))::DOUBLE
    / NULLIF(count(*) FILTER (WHERE v.uid IS NOT NULL AND v.uid <> ''), 0) AS agent_share
FROM product_views v LEFT JOIN ag a ON a.key = v.uid
GROUP BY v.d"""

DISTINCT_VIEWERS_PER_PRODUCT_SQL = f"""
SELECT d, productid, count(DISTINCT uid) AS viewers FROM product_views
WHERE productid IS NOT NULL AND {_IDENT} GROUP BY d, productid"""

PRODUCT_DAILY_VIEW_STATS_SQL = """
WITH pd AS (
  SELECT productid, d, count(*) AS n, count(uid) AS u FROM product_views
  WHERE productid IS NOT NULL GROUP BY productid, d)
SELECT productid, CAST(sum(n) AS BIGINT) AS total_views, max(n) AS max_daily_views,
  count(*) AS active_days, CAST(sum(u) AS BIGINT) AS uid_rows
FROM pd GROUP BY productid"""

TOP_PRODUCT_PER_DAY_SQL = """
WITH c AS (SELECT d, productid, count(*) AS views FROM product_views WHERE productid IS NOT NULL GROUP BY d, productid)
SELECT d, productid, views FROM c c1
WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.d = c1.d
  AND (c2.views > c1.views OR (c2.views = c1.views AND c2.productid < c1.productid)))"""

USER_DAY_VIEWED_PRODUCTS_SQL = f"""
SELECT uid, d, count(*) AS views, string_agg(CAST(productid AS VARCHAR), ',' ORDER BY productid) AS products
FROM product_views WHERE {_IDENT} AND productid IS NOT NULL GROUP BY uid, d"""

DISTINCT_USER_PRODUCT_PAIRS_SQL = f"""
SELECT uid, productid, min(d) AS first_d, count(*) AS views FROM product_views
WHERE {_IDENT} AND productid IS NOT NULL GROUP BY uid, productid"""

USER_VIEW_SPAN_SQL = f"""
WITH s AS (SELECT uid, min(vtime) AS first_view, max(vtime) AS last_view FROM product_views
           WHERE {_IDENT} GROUP BY uid),
u AS (SELECT *, epoch_us(last_view) - epoch_us(first_view) AS us FROM s)
SELECT uid, first_view, last_view, us // 1000 AS elapsed_ms, us // 1000000 AS elapsed_s,
  us // 60000000 AS elapsed_min, us // 3600000000 AS elapsed_h, us // 86400000000 AS elapsed_days
FROM u"""

SORTED_VIEWS_SQL = """
SELECT uid, productid, d, vtime FROM product_views
ORDER BY d, vtime, uid ASC NULLS FIRST, productid ASC NULLS FIRST"""

LATEST_VIEWS_TOP_SQL = """
SELECT uid, productid, d, vtime FROM product_views
ORDER BY vtime DESC, uid ASC NULLS FIRST, productid ASC NULLS FIRST, d DESC LIMIT 100"""

_PIVOT_VIEWS = f"""
WITH seg AS (SELECT productid, productpattern, d - 1 AS effday FROM product_daily
             WHERE d BETWEEN DATE '2026-09-15' AND DATE '2026-09-30' AND {_SEG_FILTER}),
v AS (
  SELECT v.uid, s.productpattern AS pattern FROM product_views v
  JOIN seg s ON v.productid = s.productid AND v.d = s.effday
  WHERE v.d BETWEEN DATE '2026-09-14' AND DATE '2026-09-29' AND v.uid IS NOT NULL AND v.uid <> '')"""

_PIVOT_COLS = ",\n  ".join(f"count(*) FILTER (WHERE pattern = '{p}') AS views_{i}"
                           for i, p in enumerate(_PATTERNS, start=1))

USER_PATTERN_VIEW_PIVOT_SQL = _PIVOT_VIEWS + f"""
SELECT uid,
  {_PIVOT_COLS},
  count(*) AS total_views
FROM v GROUP BY uid"""

USER_TOP_PATTERNS_SQL = _PIVOT_VIEWS + """,
c AS (SELECT uid, pattern, count(*) AS views FROM v GROUP BY uid, pattern),
m AS (SELECT uid, max(views) AS mx FROM c GROUP BY uid),
t AS (SELECT c.* FROM c JOIN m ON c.uid = m.uid AND c.views = m.mx WHERE c.views > 0)
SELECT t.uid, t.pattern, t.views, (SELECT count(*) FROM t t2 WHERE t2.uid = t.uid) AS n_top FROM t"""

VIEW_ORDER_LAG_HISTOGRAM_SQL = _with("productpattern", True) + """
SELECT CAST(o.orderdate - w.d AS INTEGER) AS lag, count(*) AS views, count(DISTINCT o.uid) AS users
FROM single o JOIN vw w ON w.uid = o.uid AND w.d BETWEEN o.orderdate - 6 AND o.orderdate
  AND w.productid <> o.bought_id
GROUP BY 1"""

PEAK_VIEW_HOUR_PER_PRODUCT_SQL = """
WITH h AS (SELECT productid, CAST(hour(vtime) AS INTEGER) AS hour, count(*) AS views FROM product_views
           WHERE productid IS NOT NULL GROUP BY ALL)
SELECT productid, hour, views FROM h h1
WHERE NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.productid = h1.productid
  AND (h2.views > h1.views OR (h2.views = h1.views AND h2.hour < h1.hour)))"""
