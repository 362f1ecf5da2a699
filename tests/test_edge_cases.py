"""A small hand-built data set with worked-out answers (run date 2017-03-02).

All rows are made up for the test. Products 1 to 9 exist every day from 02-10 to
03-02; users a to m each test one rule: the share threshold, ties, views of the
bought product, two orders, look-back lags of 6, 7 and -1 days, the one-day
product shift, string id matching, the order window and a stale snapshot.
"""

import dataclasses
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tourlens.config import SEGMENT_CATEGORIES as CAT
from tourlens.config import SEGMENT_PATTERNS as PAT
from tourlens.config import AnalysisParams
from tourlens.plans import cleansing, preference
from tourlens.sources.tables import SCHEMAS, Tables

AS_OF = dt.date(2017, 3, 2)


def D(month, day):
    return dt.date(2017, month, day)


def _products():
    rows = []
    day = D(2, 10)
    while day <= D(3, 2):
        spec = {1: (PAT[0], "2"), 2: (PAT[0], "2"), 3: (PAT[1], "4"), 4: (PAT[2], "8"), 5: (PAT[3], None),
                6: (PAT[4], "16"), 7: (PAT[5], "32"), 8: (PAT[0], "2"),
                9: (PAT[0] if day <= D(2, 25) else PAT[1], "4")}
        for pid, (pattern, level) in spec.items():
            rows.append((pid, f"p{pid}", "X" if pid == 8 else "L", CAT[0], pattern, level, day))
        day += dt.timedelta(days=1)
    return rows


def _orders_and_views():
    done, cancelled = "已成交", "已取消"
    orders, views = [], []
    oid = iter(range(100, 1000))

    def order(uid, pkg="1", day=D(2, 25), status=done, snap=D(3, 1)):
        orders.append((next(oid), pkg, "app", uid, day, status, snap))

    def view(uid, pid, day=D(2, 25)):
        views.append((uid, pid, day, dt.datetime.combine(day, dt.time(12))))

    for uid in "abcdefghijkl":
        if uid == "h":
            order(uid, pkg="9")
        elif uid == "j":
            order(uid, pkg="01")
        elif uid == "k":
            order(uid, day=D(3, 1))
        else:
            order(uid)
    order("m", snap=D(2, 28))
    order("f", day=D(2, 24))
    order("i", pkg="8")
    order("i", pkg="0")
    order("i", pkg="2", status=cancelled)
    seen = {"a": [2, 2, 3], "b": [2, 3, 3, 3, 3], "c": [2] + [3] * 5, "d": [2, 3, 4, 5, 6, 7], "e": [1],
            "f": [2], "h": [3], "i": [2, 5], "j": [2], "k": [2], "m": [2]}
    for uid, pids in seen.items():
        for pid in pids:
            view(uid, pid)
    view("g", 2, D(2, 19))
    view("g", 3, D(2, 18))
    view("g", 3, D(2, 26))
    view("", 2)
    view(None, 2)
    return orders, views


def _fraud_and_agents():
    fraud = [(1, 1, "a", D(2, 20), CAT[0], PAT[0], D(3, 1)), (2, 1, "b", D(2, 25), CAT[0], PAT[0], D(3, 1)),
             (3, 1, "f", D(2, 24), CAT[0], PAT[0], D(3, 1)), (4, 1, "f", D(2, 25), CAT[0], PAT[0], D(3, 1))]
    agents = [("c", "1", D(3, 1)), ("d", "0", D(3, 1)), ("e", "1", D(2, 28))]
    return fraud, agents


@pytest.fixture(scope="module")
def tables(spark):
    base = tempfile.mkdtemp(prefix="tourlens-edge-")
    orders, views = _orders_and_views()
    fraud, agents = _fraud_and_agents()
    for name, rows in [("product_daily", _products()), ("order_detail", orders), ("product_views", views),
                       ("fraud_orders", fraud), ("agent_flags", agents)]:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return Tables(spark, base)


def test_input_sizes(tables):
    assert tables.product_daily.count() == 189
    assert tables.order_detail.count() == 17
    assert tables.product_views.count() == 33


def test_joined_orders_and_single_order_buyers(spark, tables):
    run = preference.Run(spark, [AS_OF], AnalysisParams())
    joined = preference.segment_orders(tables.order_detail, tables.product_daily, run)
    assert joined.count() == 11
    assert preference.single_order_buyers(joined, "productpattern").count() == 9


def test_preference_summary(spark, tables):
    r = preference.preference_summary(spark, tables, [AS_OF]).collect()[0]
    assert (r.views_total, r.views_identified) == (33, 31)
    assert (r.share_orders, r.total_orders, r.top_orders) == (5, 7, 5)
    assert (r.order_start, r.order_end, r.view_start, r.view_end) == (D(2, 19), D(2, 28), D(2, 13), D(2, 28))


def test_profile_rows(spark, tables):
    dist = preference.view_distribution(spark, tables, [AS_OF])
    prof = {r.uid: r for r in preference.preference_profile(dist, PAT).collect()}
    assert set(prof) == {"a", "b", "c", "d", "g", "h", "i"}
    own_total = {u: (r.views_1 if r.bought == PAT[0] else r.views_2, r.total_views) for u, r in prof.items()}
    assert own_total["a"] == (2, 3) and own_total["b"] == (1, 5) and own_total["c"] == (1, 6)
    assert (prof["b"].share_flag, prof["c"].share_flag) == (1, 0)
    assert (prof["d"].top_flag, prof["d"].share_flag) == (1, 0)
    # Partition 02-26 describes 02-25, the day product 9 switched pattern.
    assert prof["h"].bought == PAT[1] and prof["h"].views_2 == 1


def test_level_ties(spark, tables):
    params = dataclasses.replace(AnalysisParams(), attr="productlevel", exclude_bought=False)
    r = preference.top_tie_ratio(preference.view_distribution(spark, tables, [AS_OF], params)).collect()[0]
    assert (r.tied_users, r.matched_users, r.tied_rows, r.matched_rows) == (2, 6, 8, 13)


def test_cleansing_scopes(spark, tables):
    _, joined = cleansing.segment_order_rows(spark, tables, AS_OF)
    assert joined.count() == 11
    counts = [cleansing.clean_orders(spark, tables, AS_OF, scope).count()
              for scope in ("first_day", "all_days", "user")]
    assert counts == [8, 7, 6]
    kept = {r.uid for r in cleansing.clean_orders(spark, tables, AS_OF).collect()}
    assert "c" not in kept and "d" in kept and "e" in kept


def test_no_day_shift_changes_the_answer(spark, tables):
    # Moving every partition a day later cancels the one-day shift the jobs apply.
    shifted = tables.product_daily.withColumn("d", F.date_add("d", 1))
    unshifted = type("T", (), {})()
    for name in ("order_detail", "product_views", "fraud_orders", "agent_flags"):
        setattr(unshifted, name, getattr(tables, name))
    unshifted.product_daily = shifted
    r = preference.preference_summary(spark, unshifted, [AS_OF]).collect()[0]
    assert (r.share_orders, r.total_orders, r.top_orders) != (5, 7, 5)
