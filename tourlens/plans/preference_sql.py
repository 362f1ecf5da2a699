"""Reference SQL (DuckDB dialect) for the preference and tie reports.

Written in join-back form (a HAVING subquery for single-order users, a self-join
for the per-user maximum), independently of the window-free DataFrame plan, so a
test that compares the two checks the plan's formulation. The constants are for
run date 2026-10-01; ``summary_sql`` writes the report for any run date.
"""

import datetime as dt


def _bounds(as_of: str) -> dict:
    t = dt.date.fromisoformat(as_of)

    def f(n: int) -> str:
        return (t - dt.timedelta(days=n)).isoformat()

    return {"as_of": as_of, "snap": f(1), "o_start": f(11), "o_end": f(2), "v_start": f(17),
            "v_end": f(2), "p_start": f(16), "p_end": f(1)}

_SEGMENT = """
seg AS (
  SELECT productid, productcategory, productpattern, productlevel, d - 1 AS effday
  FROM product_daily
  WHERE d BETWEEN DATE '{p_start}' AND DATE '{p_end}'
    AND producttype = 'L'
    AND productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
)"""

_ORDERS = """
ord AS (
  SELECT o.uid, o.orderdate, o.pkg, s.productid AS bought_id, s.{attr} AS bought
  FROM order_detail o
  JOIN seg s ON o.pkg = CAST(s.productid AS VARCHAR) AND o.orderdate = s.effday
  WHERE o.d = DATE '{snap}' AND o.orderstatus = '已成交'
    AND o.orderdate BETWEEN DATE '{o_start}' AND DATE '{o_end}' {clean}
),
single AS (
  SELECT * FROM ord
  WHERE uid IN (SELECT uid FROM ord WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) = 1)
)"""

_VIEWS = """
vw AS (
  SELECT v.uid, v.productid, v.d, s.{attr} AS viewed
  FROM product_views v JOIN seg s ON v.productid = s.productid AND v.d = s.effday
  WHERE v.d BETWEEN DATE '{v_start}' AND DATE '{v_end}' AND v.uid IS NOT NULL AND v.uid <> ''
),
dist AS (
  SELECT o.uid, o.orderdate, o.pkg, o.bought, w.viewed, count(*) AS views
  FROM single o JOIN vw w
    ON w.uid = o.uid AND w.d BETWEEN o.orderdate - 6 AND o.orderdate {exclude}
  GROUP BY ALL
)"""


_CLEAN = """
    AND NOT EXISTS (SELECT 1 FROM agent_flags a WHERE a.d = DATE '{snap}' AND a.value = '1' AND a.key = o.uid)
    AND NOT EXISTS (
      SELECT 1 FROM fraud_orders f
      WHERE f.d = DATE '{snap}' AND f.uid = o.uid
        AND f.productcategoryname IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
        AND f.productpatternname IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
        AND f.orderdate BETWEEN DATE '{o_start}' AND DATE '{o_end}'
      HAVING min(f.orderdate) = o.orderdate)"""


def _with(attr: str, exclude: bool, as_of: str = "2026-10-01", clean: bool = False) -> str:
    b = _bounds(as_of)
    ex = "AND w.productid <> o.bought_id" if exclude else ""
    cl = _CLEAN.format(**b) if clean else ""
    body = ",".join([_SEGMENT.format(**b), _ORDERS.format(attr=attr, clean=cl, **b),
                     _VIEWS.format(attr=attr, exclude=ex, **b)])
    return "WITH" + body


PATTERN_DISTRIBUTION_SQL = _with("productpattern", True) + "\nSELECT * FROM dist"

_PROFILE = """,
prof AS (
  SELECT uid, orderdate, pkg, bought,
    {cols},
    CAST({total} AS BIGINT) AS total_views,
    CASE WHEN coalesce(sum(views) FILTER (WHERE viewed = bought), 0) / ({total}) >= 0.2
         THEN 1 ELSE 0 END AS share_flag,
    CASE WHEN coalesce(sum(views) FILTER (WHERE viewed = bought), 0) > 0
          AND coalesce(sum(views) FILTER (WHERE viewed = bought), 0) = max(views) THEN 1 ELSE 0 END AS top_flag
  FROM dist GROUP BY uid, orderdate, pkg, bought
  HAVING {total} > 0
)"""
_PATTERNS = ("跟团游", "私家团", "当地参团", "当地组团", "独立成团", "半自助游")
_CATEGORIES = ("国内旅游", "出境旅游", "境内N日游", "境外N日游")


def _profile_parts(values) -> tuple[str, str]:
    cols = ",\n    ".join(
        f"CAST(coalesce(sum(views) FILTER (WHERE viewed = '{v}'), 0) AS BIGINT) AS views_{i}"
        for i, v in enumerate(values, start=1))
    total = " + ".join(f"coalesce(sum(views) FILTER (WHERE viewed = '{v}'), 0)" for v in values)
    return cols, total


_COLS, _TOTAL = _profile_parts(_PATTERNS)

PREFERENCE_PROFILE_SQL = (PATTERN_DISTRIBUTION_SQL.replace("\nSELECT * FROM dist", "")
                          + _PROFILE.format(cols=_COLS, total=_TOTAL) + "\nSELECT * FROM prof")

_SUMMARY = """
SELECT DATE '{as_of}' AS as_of, DATE '{o_start}' AS order_start, DATE '{o_end}' AS order_end,
  DATE '{v_start}' AS view_start, DATE '{v_end}' AS view_end, 7 AS view_days, 0.2::DOUBLE AS threshold,
  (SELECT count(*) FROM product_views WHERE d BETWEEN DATE '{v_start}' AND DATE '{v_end}') AS views_total,
  (SELECT count(*) FROM product_views WHERE d BETWEEN DATE '{v_start}' AND DATE '{v_end}'
     AND uid IS NOT NULL AND uid <> '') AS views_identified,
  CAST((SELECT coalesce(sum(share_flag), 0) FROM prof) AS BIGINT) AS share_orders,
  (SELECT count(*) FROM prof) AS total_orders,
  (SELECT sum(share_flag)::DOUBLE / NULLIF(count(*), 0) FROM prof) AS share_ratio,
  CAST((SELECT coalesce(sum(top_flag), 0) FROM prof) AS BIGINT) AS top_orders,
  (SELECT sum(top_flag)::DOUBLE / NULLIF(count(*), 0) FROM prof) AS top_ratio
"""


def summary_sql(as_of: str, clean: bool = False, attr: str = "productpattern", values=_PATTERNS) -> str:
    """The preference report for one run date and compared attribute, optionally on cleansed orders."""
    cols, total = _profile_parts(values)
    return (_with(attr, True, as_of, clean) + _PROFILE.format(cols=cols, total=total)
            + _SUMMARY.format(**_bounds(as_of)))


PREFERENCE_SUMMARY_SQL = summary_sql("2026-10-01")

CLEAN_PREFERENCE_SUMMARY_SQL = ("SELECT share_orders, total_orders, share_ratio, top_orders, top_ratio FROM ("
                                + summary_sql("2026-10-01", clean=True) + ")")

PREFERENCE_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({summary_sql(d)})" for d in ("2026-09-29", "2026-09-30", "2026-10-01", "2026-10-02"))

PREFERENCE_REPORT_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT *, 'productpattern' AS attr, 10 AS order_days FROM ({summary_sql(d)})"
    for d in ("2026-09-30", "2026-10-01"))

LEVEL_DISTRIBUTION_SQL = _with("productlevel", False) + "\nSELECT * FROM dist"

TOP_LEVEL_TIE_RATIO_SQL = _with("productlevel", False) + """,
mx AS (SELECT uid, max(views) AS mx FROM dist GROUP BY uid),
tops AS (SELECT d.uid, d.viewed FROM dist d JOIN mx ON d.uid = mx.uid AND d.views = mx.mx),
ntop AS (SELECT uid, count(*) AS n_top FROM tops GROUP BY uid),
matched AS (
  SELECT DISTINCT d.uid FROM dist d JOIN tops t ON d.uid = t.uid AND d.bought = t.viewed
),
rowsper AS (SELECT uid, count(*) AS n FROM dist GROUP BY uid),
u AS (
  SELECT m.uid, n.n_top, r.n FROM matched m JOIN ntop n ON m.uid = n.uid JOIN rowsper r ON m.uid = r.uid
)
SELECT
  count(*) FILTER (WHERE n_top >= 2) AS tied_users,
  count(*) AS matched_users,
  (count(*) FILTER (WHERE n_top >= 2))::DOUBLE / NULLIF(count(*), 0) AS user_ratio,
  CAST(coalesce(sum(n) FILTER (WHERE n_top >= 2), 0) AS BIGINT) AS tied_rows,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS matched_rows,
  coalesce(sum(n) FILTER (WHERE n_top >= 2), 0)::DOUBLE / NULLIF(sum(n), 0) AS row_ratio
FROM u
"""

CATEGORY_PREFERENCE_SUMMARY_SQL = summary_sql("2026-10-01", attr="productcategory", values=_CATEGORIES)


_ANY_STATUS = """'处理中', '未提交', '已成交(部分退订)', '待处理', '已成交(全部退订)', '已成交', '已取消', '已收款'"""

PREFERENCE_BY_ORDER_STATUS_SQL = f"""
WITH seg AS (
  SELECT productid, productpattern, d - 1 AS effday FROM product_daily
  WHERE producttype = 'L' AND productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
), ord AS (
  SELECT o.uid, o.orderdate, o.orderstatus, s.productid, s.productpattern AS bought
  FROM order_detail o JOIN seg s ON o.pkg = CAST(s.productid AS VARCHAR) AND o.orderdate = s.effday
  WHERE o.d = DATE '2026-09-30' AND o.orderdate BETWEEN DATE '2026-09-20' AND DATE '2026-09-29'
    AND o.orderstatus IN ({_ANY_STATUS})
), single AS (SELECT * FROM ord WHERE uid IN (SELECT uid FROM ord GROUP BY uid HAVING count(*) = 1)),
seen AS (
  SELECT o.uid, o.orderstatus, o.bought, s.productpattern AS viewed, count(*) AS n
  FROM single o JOIN product_views v ON v.uid = o.uid AND v.uid <> '' AND v.productid <> o.productid
    AND v.d BETWEEN o.orderdate - 6 AND o.orderdate
  JOIN seg s ON s.productid = v.productid AND s.effday = v.d GROUP BY ALL
), prof AS (
  SELECT uid, orderstatus, sum(n) AS total, max(n) AS top, coalesce(sum(n) FILTER (viewed = bought), 0) AS own
  FROM seen GROUP BY uid, orderstatus
)
SELECT orderstatus, count(*) AS total_orders, count(*) FILTER (own / total >= 0.2) AS share_orders,
  share_orders / total_orders AS share_ratio, count(*) FILTER (own = top) AS top_orders, top_orders / total_orders AS top_ratio
FROM prof GROUP BY orderstatus
"""

BROWSED_BOUGHT_LIFT_SQL = f"""
WITH dist AS ({PATTERN_DISTRIBUTION_SQL}),
fav AS (SELECT * FROM dist d WHERE views = (SELECT max(views) FROM dist e WHERE e.uid = d.uid)),
users AS (SELECT count(DISTINCT uid) AS n FROM dist),
base AS (SELECT bought, count(DISTINCT uid) / (SELECT n FROM users) AS base_share FROM dist GROUP BY bought),
pair AS (SELECT viewed AS browsed, bought, count(*) AS users FROM fav GROUP BY ALL),
all_of AS (SELECT viewed AS browsed, count(*) AS browsed_users FROM fav GROUP BY ALL)
SELECT browsed, bought, users, browsed_users, users / browsed_users AS share, base_share, share / base_share AS lift
FROM pair JOIN all_of USING (browsed) JOIN base USING (bought)
"""

CONVERSION_BY_LAG_SQL = """
WITH first AS (
  SELECT v.uid, v.productid, min(v.d) AS first_view FROM product_views v
  WHERE v.d <= DATE '2026-09-29' AND v.uid <> '' AND EXISTS (
    SELECT 1 FROM product_daily p WHERE p.productid = v.productid AND p.d - 1 = v.d AND p.producttype = 'L'
      AND p.productcategory IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
      AND p.productpattern IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游'))
  GROUP BY ALL
), marked AS (
  SELECT CAST(greatest(0, DATE '2026-09-20' - first_view) AS INTEGER) AS lag, EXISTS (
    SELECT 1 FROM order_detail o WHERE o.d = DATE '2026-09-30' AND o.uid = f.uid AND o.orderstatus = '已成交'
      AND o.pkg = CAST(f.productid AS VARCHAR) AND o.orderdate BETWEEN DATE '2026-09-20' AND DATE '2026-09-29'
      AND o.orderdate >= f.first_view) AS hit
  FROM first f
)
SELECT lag, count(*) AS pairs, count(*) FILTER (hit) AS converted, converted / pairs AS share FROM marked GROUP BY lag
"""

FRAUD_USER_VIEWS_SQL = """
WITH fraud AS (
  SELECT DISTINCT uid, orderdate FROM fraud_orders
  WHERE d = DATE '2026-09-30' AND uid <> '' AND orderdate BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
    AND productcategoryname IN ('国内旅游', '出境旅游', '境内N日游', '境外N日游')
    AND productpatternname IN ('跟团游', '私家团', '当地参团', '当地组团', '独立成团', '半自助游')
), days AS (SELECT uid, count(*) AS fraud_days FROM fraud GROUP BY uid),
seen AS (
  SELECT v.uid, count(*) FILTER (f.uid IS NOT NULL) AS hot, count(*) FILTER (f.uid IS NULL) AS cold
  FROM product_views v LEFT JOIN fraud f ON f.uid = v.uid AND f.orderdate = v.d
  WHERE v.d BETWEEN DATE '2026-07-02' AND DATE '2026-09-29' GROUP BY v.uid
)
SELECT uid, fraud_days, 90 - fraud_days AS other_days, coalesce(hot, 0) AS fraud_day_views, coalesce(cold, 0) AS other_day_views,
  coalesce(hot, 0) / fraud_days AS fraud_daily_views, coalesce(cold, 0) / nullif(90 - fraud_days, 0) AS other_daily_views
FROM days LEFT JOIN seen USING (uid)
"""
