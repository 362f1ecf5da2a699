"""Reference SQL (DuckDB dialect) for the order snapshot jobs."""

INGEST_ORDER_SNAPSHOT_SQL = """
SELECT DISTINCT orderid, pkg, serverfrom, uid, orderdate, orderstatus, d FROM order_detail
WHERE d = DATE '2026-10-01' AND orderid IS NOT NULL AND orderdate IS NOT NULL AND orderdate <= d
  AND orderstatus IN ('已成交', '已取消', '处理中', '未提交', '待处理', '已收款', '已成交(部分退订)', '已成交(全部退订)')"""

ORDER_CURRENT_STATE_SQL = """
WITH s AS (SELECT * FROM order_detail WHERE d BETWEEN DATE '2026-09-28' AND DATE '2026-10-01'),
span AS (SELECT orderid, min(d) AS first_d, max(d) AS last_d FROM s GROUP BY orderid),
pick AS (
  SELECT s.orderid, s.pkg, s.serverfrom, s.uid, s.orderdate, s.orderstatus,
    row_number() OVER (PARTITION BY s.orderid ORDER BY s.orderstatus NULLS FIRST, s.pkg NULLS FIRST,
      s.uid NULLS FIRST, s.serverfrom NULLS FIRST, s.orderdate NULLS FIRST) AS rn
  FROM s JOIN span p ON s.orderid = p.orderid AND s.d = p.last_d)
SELECT k.orderid, k.pkg, k.serverfrom, k.uid, k.orderdate, k.orderstatus, p.first_d, p.last_d
FROM pick k JOIN span p ON k.orderid = p.orderid WHERE k.rn = 1"""

ORDER_STATUS_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT orderid, d, orderstatus FROM order_detail
           WHERE d BETWEEN DATE '2026-09-28' AND DATE '2026-10-01')
SELECT DISTINCT a.orderid, b.d, a.orderstatus AS old_status, b.orderstatus AS new_status
FROM s a JOIN s b ON a.orderid = b.orderid AND b.d = a.d + 1
WHERE a.orderstatus IS DISTINCT FROM b.orderstatus"""

ORDER_LATE_ARRIVALS_SQL = """
WITH p AS (SELECT orderid, min(orderdate) AS orderdate, min(d) AS first_d FROM order_detail
           WHERE d BETWEEN DATE '2026-09-28' AND DATE '2026-10-01' GROUP BY orderid),
q AS (SELECT *, greatest(orderdate, DATE '2026-09-28') AS due FROM p)
SELECT orderid, orderdate, first_d, CAST(first_d - due AS INTEGER) AS delay_days FROM q WHERE first_d > due"""

FRAUD_ORDER_ATTRIBUTION_SQL = """
WITH f AS (SELECT * FROM fraud_orders WHERE d = DATE '2026-09-30'),
o AS (SELECT * FROM order_detail WHERE d = DATE '2026-09-30')
SELECT f.orderid AS fraud_orderid, f.uid, f.orderdate, o.orderid, o.orderstatus, o.pkg,
  CASE WHEN f.orderid IS NOT NULL THEN 'orderid' ELSE 'uid_day' END AS matched_by
FROM f JOIN o ON (f.orderid IS NOT NULL AND o.orderid = f.orderid)
  OR (f.orderid IS NULL AND o.uid = f.uid AND o.orderdate = f.orderdate)"""

USER_ORDER_DATES_SQL = """
SELECT uid, count(*) AS orders,
  string_agg(strftime(orderdate, '%Y-%m-%d') || '；', '' ORDER BY orderdate, orderid) AS orderdates
FROM order_detail WHERE d = DATE '2026-09-30' AND uid IS NOT NULL GROUP BY uid"""

ORDER_PRODUCT_REPAIR_SQL = r"""
WITH o AS (
  SELECT orderid, uid, orderdate, pkg,
         TRY_CAST(nullif(regexp_extract(trim(pkg, ' '), '^0*([1-9][0-9]{0,17})$', 1), '') AS BIGINT) AS productid
  FROM order_detail
  WHERE d = DATE '2026-09-30' AND orderstatus = '已成交' AND orderdate BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
),
listings AS (
  SELECT w.productid, w.orderdate, p.producttype, p.productcategory, p.productpattern, p.productlevel,
         CAST(w.orderdate - (p.d - 1) AS INTEGER) AS listing_age,
         row_number() OVER (PARTITION BY w.productid, w.orderdate
           ORDER BY p.d DESC, p.producttype NULLS FIRST, p.productcategory NULLS FIRST,
                    p.productpattern NULLS FIRST, p.productlevel NULLS FIRST) AS place
  FROM (SELECT DISTINCT productid, orderdate FROM o) w JOIN product_daily p
    ON p.productid = w.productid AND p.d - 1 <= w.orderdate
)
SELECT o.orderid, o.uid, o.orderdate, o.pkg, o.productid, l.producttype, l.productcategory, l.productpattern,
       l.productlevel, l.listing_age
FROM o LEFT JOIN listings l ON l.productid = o.productid AND l.orderdate = o.orderdate AND l.place = 1"""
