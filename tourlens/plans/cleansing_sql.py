"""Reference SQL (DuckDB dialect) for the cleansing reports, run date 2026-10-01.

Removals are written as NOT EXISTS subqueries and the earliest fraud day as a
correlated MIN, independently of the anti-join plan.
"""

_BASE = """
WITH seg AS (
  SELECT productid, producttype, productcategory, productpattern, d - 1 AS effday
  FROM product_daily
  WHERE d BETWEEN DATE '2026-07-03' AND DATE '2026-09-30'
    AND producttype = 'L'
    AND productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
),
joined AS (
  SELECT o.orderid, o.pkg, o.serverfrom, o.uid, o.orderdate, o.orderstatus, o.d,
         s.productid, s.producttype, s.productcategory, s.productpattern, s.effday
  FROM order_detail o JOIN seg s ON o.pkg = CAST(s.productid AS VARCHAR) AND o.orderdate = s.effday
  WHERE o.d = DATE '2026-09-30' AND o.orderstatus = '已成交'
    AND o.orderdate BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
),
fraud AS (
  SELECT uid, orderdate FROM fraud_orders
  WHERE d = DATE '2026-09-30' AND orderdate BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
    AND productcategoryname IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpatternname IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
),
agents AS (SELECT key FROM agent_flags WHERE d = DATE '2026-09-30' AND value = '1')"""

_NOT_AGENT = "NOT EXISTS (SELECT 1 FROM agents a WHERE a.key = j.uid)"
_NOT_FIRST = ("NOT EXISTS (SELECT 1 FROM fraud f WHERE f.uid = j.uid AND j.orderdate = "
              "(SELECT min(f2.orderdate) FROM fraud f2 WHERE f2.uid = j.uid))")
_NOT_ANY = "NOT EXISTS (SELECT 1 FROM fraud f WHERE f.uid = j.uid AND f.orderdate = j.orderdate)"
_NOT_USER = "NOT EXISTS (SELECT 1 FROM fraud f WHERE f.uid = j.uid)"

CLEAN_ORDERS_SQL = _BASE + f",\nclean AS (SELECT * FROM joined j WHERE {_NOT_FIRST} AND {_NOT_AGENT})\nSELECT * FROM clean"
CLEAN_ORDERS_ALL_FRAUD_DAYS_SQL = _BASE + f"\nSELECT * FROM joined j WHERE {_NOT_ANY} AND {_NOT_AGENT}"
CLEAN_ORDERS_WITHOUT_FRAUD_USERS_SQL = _BASE + f"\nSELECT * FROM joined j WHERE {_NOT_USER} AND {_NOT_AGENT}"

CLEAN_ORDERS_PER_USER_SQL = CLEAN_ORDERS_SQL.replace(
    "\nSELECT * FROM clean", "\nSELECT uid, count(*) AS orders FROM clean GROUP BY uid")
REPEAT_CLEAN_BUYERS_SQL = CLEAN_ORDERS_SQL.replace(
    "\nSELECT * FROM clean",
    "\nSELECT uid, count(*) AS orders FROM clean WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) >= 2")

ORDER_EXCLUSION_REASONS_SQL = _BASE + f"""
SELECT orderid, uid, orderdate,
  CASE WHEN {_NOT_FIRST} THEN 0 ELSE 1 END AS fraud_first_day,
  CASE WHEN {_NOT_ANY} THEN 0 ELSE 1 END AS fraud_any_day,
  CASE WHEN {_NOT_AGENT} THEN 0 ELSE 1 END AS agent
FROM joined j"""

DAILY_ORDER_FUNNEL_SQL = _BASE + f""",
completed AS (
  SELECT orderdate, count(*) AS completed FROM order_detail
  WHERE d = DATE '2026-09-30' AND orderstatus = '已成交'
    AND orderdate BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
  GROUP BY orderdate
),
segc AS (SELECT orderdate, count(*) AS segment FROM joined GROUP BY orderdate),
cleanc AS (SELECT orderdate, count(*) AS clean FROM joined j WHERE {_NOT_FIRST} AND {_NOT_AGENT} GROUP BY orderdate)
SELECT c.orderdate, c.completed, coalesce(s.segment, 0) AS segment, coalesce(k.clean, 0) AS clean
FROM completed c LEFT JOIN segc s USING (orderdate) LEFT JOIN cleanc k USING (orderdate)"""

PATTERN_ALTERNATIVES_NOT_BOUGHT_SQL = CLEAN_ORDERS_SQL.replace("\nSELECT * FROM clean", """,
pats AS (SELECT unnest(['跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游']) AS alternative)
SELECT c.orderid, c.uid, c.productpattern AS bought, p.alternative
FROM clean c JOIN pats p ON p.alternative <> c.productpattern""")


AGENT_ORDER_SHARE_DAILY_SQL = _BASE + f"""
SELECT orderdate, count(*) AS segment,
  count(*) FILTER (WHERE NOT {_NOT_AGENT}) AS agent_orders,
  (count(*) FILTER (WHERE NOT {_NOT_AGENT}))::DOUBLE / count(*) AS agent_share
FROM joined j GROUP BY orderdate"""

# The channel report in the form that analysts pass to ``sql_report``; it runs in either dialect.
ORDER_CHANNEL_REPORT = """
SELECT CASE grouping(serverfrom) * 2 + grouping(productpattern)
         WHEN 0 THEN 'both' WHEN 1 THEN 'serverfrom' WHEN 2 THEN 'productpattern' ELSE 'all' END AS level,
       serverfrom, productpattern, count(*) AS orders,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS buyers
FROM {orders}
GROUP BY GROUPING SETS ((serverfrom, productpattern), (serverfrom), (productpattern), ())
HAVING count(*) > 0"""

ORDER_CHANNEL_REPORT_SQL = CLEAN_ORDERS_SQL.replace("\nSELECT * FROM clean", ORDER_CHANNEL_REPORT.format(orders="clean"))
