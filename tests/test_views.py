import pytest

from tourlens import jobs
from tourlens.plans import views_sql as ref

from .conftest import assert_same, duck

CASES = [
    (jobs.daily_view_counts, ref.DAILY_VIEW_COUNTS_SQL),
    (jobs.agent_view_share_daily, ref.AGENT_VIEW_SHARE_DAILY_SQL),
    (jobs.distinct_viewers_per_product, ref.DISTINCT_VIEWERS_PER_PRODUCT_SQL),
    (jobs.product_daily_view_stats, ref.PRODUCT_DAILY_VIEW_STATS_SQL),
    (jobs.top_product_per_day, ref.TOP_PRODUCT_PER_DAY_SQL),
    (jobs.user_day_viewed_products, ref.USER_DAY_VIEWED_PRODUCTS_SQL),
    (jobs.distinct_user_product_pairs, ref.DISTINCT_USER_PRODUCT_PAIRS_SQL),
    (jobs.user_view_span, ref.USER_VIEW_SPAN_SQL),
    (jobs.sorted_views, ref.SORTED_VIEWS_SQL),
    (jobs.latest_views_top, ref.LATEST_VIEWS_TOP_SQL),
    (jobs.user_pattern_view_pivot, ref.USER_PATTERN_VIEW_PIVOT_SQL),
    (jobs.user_top_patterns, ref.USER_TOP_PATTERNS_SQL),
    (jobs.view_order_lag_histogram, ref.VIEW_ORDER_LAG_HISTOGRAM_SQL),
    (jobs.peak_view_hour_per_product, ref.PEAK_VIEW_HOUR_PER_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_sorted_views_order(spark, odd):
    rows = jobs.sorted_views(spark, odd).collect()

    def key(r):
        return (r.d, r.vtime, r.uid is not None, r.uid or "", r.productid is not None, r.productid or 0)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    latest = jobs.latest_views_top(spark, odd).collect()
    _, want = duck(odd, ref.LATEST_VIEWS_TOP_SQL)
    assert [tuple(r) for r in latest] == [tuple(r) for r in want]


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r.d, r.productid): r.viewers for r in jobs.distinct_viewers_per_product(spark, sf001).collect()}
    approx = {(r.d, r.productid): r.viewers
              for r in jobs.distinct_viewers_per_product_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n < 10:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.1 * n


def test_quantiles_within_rank_error(spark, sf001):
    _, rows = duck(sf001, """SELECT d, uid, count(*) AS c FROM product_views
                            WHERE uid IS NOT NULL AND uid <> '' GROUP BY d, uid""")
    per_day = {}
    for d, _, c in rows:
        per_day.setdefault(d, []).append(c)
    got = {r.d: r for r in jobs.views_per_user_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == per_day.keys()
    for d, cs in per_day.items():
        cs.sort()
        n = len(cs)
        assert got[d].users == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            ranks = [i for i, c in enumerate(cs, start=1) if c == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_stored_sketches_merge_over_days(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from tourlens.plans import views as vw
    from tourlens.sources.tables import Tables

    views = Tables(spark, sf001).product_views
    lo, hi = dt.date(2026, 9, 1), dt.date(2026, 9, 30)
    merged = {r.productid: r.viewers for r in vw.viewers_over_days(vw.viewer_sketches(views), lo, hi).collect()}
    exact = {r.productid: r.n for r in views.where(F.col("d").between(lo, hi))
             .where("uid IS NOT NULL AND uid <> '' AND productid IS NOT NULL")
             .groupBy("productid").agg(F.count_distinct("uid").alias("n")).collect()}
    assert merged.keys() == exact.keys()
    assert all(abs(merged[p] - n) <= 0.1 * n if n >= 10 else merged[p] == n for p, n in exact.items())
