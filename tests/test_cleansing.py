import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from tourlens import jobs
from tourlens.plans import cleansing as cln
from tourlens.plans import cleansing_sql as ref
from tourlens.sources.tables import Tables

from .conftest import assert_same, bag

CASES = [
    (jobs.clean_orders, ref.CLEAN_ORDERS_SQL),
    (jobs.clean_orders_all_fraud_days, ref.CLEAN_ORDERS_ALL_FRAUD_DAYS_SQL),
    (jobs.clean_orders_without_fraud_users, ref.CLEAN_ORDERS_WITHOUT_FRAUD_USERS_SQL),
    (jobs.clean_orders_per_user, ref.CLEAN_ORDERS_PER_USER_SQL),
    (jobs.repeat_clean_buyers, ref.REPEAT_CLEAN_BUYERS_SQL),
    (jobs.order_exclusion_reasons, ref.ORDER_EXCLUSION_REASONS_SQL),
    (jobs.daily_order_funnel, ref.DAILY_ORDER_FUNNEL_SQL),
    (jobs.pattern_alternatives_not_bought, ref.PATTERN_ALTERNATIVES_NOT_BOUGHT_SQL),
    (jobs.agent_order_share_daily, ref.AGENT_ORDER_SHARE_DAILY_SQL),
    (jobs.order_channel_report, ref.ORDER_CHANNEL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_scopes_nest(spark, odd):
    first = bag(jobs.clean_orders(spark, odd).collect())
    every = bag(jobs.clean_orders_all_fraud_days(spark, odd).collect())
    users = bag(jobs.clean_orders_without_fraud_users(spark, odd).collect())
    assert not (users - every) and not (every - first)


def test_clean_rows_are_the_unflagged_rows(spark, odd):
    reasons = jobs.order_exclusion_reasons(spark, odd)
    kept = reasons.where("fraud_first_day = 0 AND agent = 0").count()
    assert kept == jobs.clean_orders(spark, odd).count()


def test_sql_report_leaves_no_name(spark):
    out = cln.sql_report("SELECT a + 1 AS b FROM {numbers} WHERE a > 1", numbers=spark.range(4).toDF("a"))
    assert sorted(r.b for r in out.collect()) == [3, 4] and not spark.catalog.listTables()


def _usable_price(xml):
    try:
        found = ET.fromstring(xml).findall(".//attr[@name='price']") if xml is not None else []
    except ET.ParseError:
        return None
    text = "".join(found[-1].itertext()) if found else ""
    return int(text) if re.fullmatch("[0-9]{1,9}", text) else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_booking_value_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    versions = defaultdict(list)
    for r in Tables(spark, tables).product_feed.collect():
        if _usable_price(r.xml) is not None:
            versions[r.productid].append((r.d, _usable_price(r.xml)))
    want = defaultdict(lambda: [0, 0, 0])
    for r in jobs.clean_orders(spark, tables).collect():
        price = max((v for v in versions[r.productid] if v[0] <= r.orderdate), default=(None, None))[1]
        row = want[r.orderdate, r.productpattern]
        row[0] += 1
        row[1] += price is not None
        row[2] += price or 0
    got = {(r.orderdate, r.productpattern): list(r)[2:] for r in jobs.booking_value_daily(spark, tables).collect()}
    assert got == want and sum(v[1] for v in want.values()) > 0


def test_price_valid_on_the_order_day(spark):
    day = lambda n: dt.date(2026, 9, n)
    xml = lambda *prices: "<product><attrs>" + "".join(f"<attr name='price'>{p}</attr>" for p in prices) + "</attrs></product>"
    feed = [(1, day(5), xml(100)), (1, day(5), xml(7, 120)), (1, day(7), xml("1e3")), (1, day(7), "<product>"),
            (1, day(8), xml(5, "")), (1, day(9), xml(300)), (2, day(9), xml(1)), (None, day(1), xml(9)), (1, day(8), None)]
    orders = [(1, day(4), "x"), (1, day(5), "x"), (1, day(8), "x"), (1, day(8), "x"), (1, day(9), "y"), (2, day(8), "x")]
    out = cln.booking_value_daily(spark.createDataFrame(orders, "productid long, orderdate date, productpattern string"),
                                  spark.createDataFrame(feed, "productid long, d date, xml string"))
    assert {tuple(r) for r in out.collect()} == {(day(4), "x", 1, 0, 0), (day(5), "x", 1, 1, 120), (day(8), "x", 3, 2, 240),
                                                 (day(9), "y", 1, 1, 300)}
