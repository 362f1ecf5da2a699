"""Reference SQL (DuckDB dialect) for the catalogue reports."""

_SEG = """producttype = 'L'
  AND productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
  AND productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')"""

_GRADE = """CASE productlevel WHEN '0' THEN 0 WHEN '1' THEN 0 WHEN '64' THEN 2 WHEN '2' THEN 3
  WHEN '4' THEN 4 WHEN '8' THEN 5 WHEN '16' THEN 6 WHEN '32' THEN 7 END"""

SEGMENT_PRODUCT_DAYS_SQL = f"""
SELECT productid, productcategory, productpattern, productlevel, d - 1 AS effday
FROM product_daily WHERE {_SEG}"""

PRODUCT_ATTRIBUTE_HISTORY_SQL = """
WITH conf AS (
  SELECT DISTINCT a.productid, a.d FROM product_daily a JOIN product_daily b
    ON a.productid = b.productid AND a.d = b.d
   AND (a.producttype IS DISTINCT FROM b.producttype OR a.productcategory IS DISTINCT FROM b.productcategory
     OR a.productpattern IS DISTINCT FROM b.productpattern OR a.productlevel IS DISTINCT FROM b.productlevel)),
days AS (
  SELECT DISTINCT productid, d, producttype, productcategory, productpattern, productlevel
  FROM product_daily p
  WHERE NOT EXISTS (SELECT 1 FROM conf c WHERE c.productid = p.productid AND c.d = p.d)),
marked AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NOT NULL
      AND lag(producttype) OVER w IS NOT DISTINCT FROM producttype
      AND lag(productcategory) OVER w IS NOT DISTINCT FROM productcategory
      AND lag(productpattern) OVER w IS NOT DISTINCT FROM productpattern
      AND lag(productlevel) OVER w IS NOT DISTINCT FROM productlevel THEN 0 ELSE 1 END AS start
  FROM days WINDOW w AS (PARTITION BY productid ORDER BY d)),
grp AS (SELECT *, sum(start) OVER (PARTITION BY productid ORDER BY d) AS g FROM marked)
SELECT productid, min(d) AS valid_from, max(d) AS valid_to, any_value(producttype) AS producttype,
  any_value(productcategory) AS productcategory, any_value(productpattern) AS productpattern,
  any_value(productlevel) AS productlevel
FROM grp GROUP BY productid, g"""

LEVEL_GRADE_DECODE_SQL = f"""
SELECT productlevel, {_GRADE} AS grade, count(*) AS rows FROM product_daily GROUP BY productlevel"""

PRODUCT_LOW_GRADE_SHARE_SQL = f"""
WITH g AS (SELECT d, {_GRADE} AS grade FROM product_daily)
SELECT d, count(*) AS rows, count(grade) AS graded, count(*) FILTER (WHERE grade < 4) AS low,
  (count(*) FILTER (WHERE grade < 4))::DOUBLE / NULLIF(count(grade), 0) AS low_share
FROM g GROUP BY d"""

PRODUCT_NAME_DROP_RIGHT_SQL = """
SELECT DISTINCT productname,
  CASE WHEN length(productname) <= 2 THEN '' ELSE left(productname, length(productname) - 2) END AS short_name
FROM product_daily WHERE productname IS NOT NULL"""

PRODUCT_CONVERSION_DAILY_SQL = f"""
WITH keys AS (
  SELECT DISTINCT productid, d - 1 AS effday FROM product_daily
  WHERE {_SEG} AND d - 1 BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'),
v AS (SELECT productid, d, count(*) AS views FROM product_views
      WHERE uid IS NOT NULL AND uid <> '' GROUP BY productid, d),
o AS (SELECT pkg, orderdate, count(*) AS orders FROM order_detail
      WHERE d = DATE '2026-09-30' AND orderstatus = '已成交' GROUP BY pkg, orderdate),
j AS (
  SELECT k.productid, k.effday, coalesce(v.views, 0) AS views, coalesce(o.orders, 0) AS orders
  FROM keys k LEFT JOIN v ON v.productid = k.productid AND v.d = k.effday
  LEFT JOIN o ON o.pkg = CAST(k.productid AS VARCHAR) AND o.orderdate = k.effday)
SELECT productid, effday, views, orders, orders::DOUBLE / NULLIF(views, 0) AS conversion
FROM j WHERE views + orders > 0"""

INGEST_PRODUCT_SNAPSHOT_SQL = """
WITH valid AS (
  SELECT DISTINCT productid, productname, producttype, productcategory, productpattern, productlevel, d
  FROM product_daily
  WHERE d = DATE '2026-10-01' AND productid IS NOT NULL AND producttype IS NOT NULL
    AND (productlevel IS NULL OR productlevel IN ('0', '1', '2', '4', '8', '16', '32', '64')))
SELECT * FROM valid
WHERE productid IN (SELECT productid FROM valid GROUP BY productid HAVING count(*) = 1)"""
