import datetime as dt

import pytest

from tourlens import jobs
from tourlens.plans import orders as od
from tourlens.plans import orders_sql as ref
from tourlens.session import new_location
from tourlens.sources.current_table import CurrentTable
from tourlens.sources.tables import SCHEMAS, Tables

from .conftest import assert_same, bag

CASES = [
    (jobs.ingest_order_snapshot, ref.INGEST_ORDER_SNAPSHOT_SQL),
    (jobs.order_current_state, ref.ORDER_CURRENT_STATE_SQL),
    (jobs.order_status_changes, ref.ORDER_STATUS_CHANGES_SQL),
    (jobs.order_late_arrivals, ref.ORDER_LATE_ARRIVALS_SQL),
    (jobs.fraud_order_attribution, ref.FRAUD_ORDER_ATTRIBUTION_SQL),
    (jobs.user_order_dates, ref.USER_ORDER_DATES_SQL),
    (jobs.order_product_repair, ref.ORDER_PRODUCT_REPAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_current_state_resumes_and_ignores_repeats(spark, odd):
    orders = Tables(spark, odd).order_detail
    full = bag(jobs.order_current_state(spark, odd).collect())
    table = CurrentTable(spark, new_location(spark, "current"), od.CURRENT_SCHEMA)
    # A run that stopped after two snapshots, then a rerun of all four.
    od.apply_order_snapshots(spark, orders, jobs.SNAPSHOTS[:2], table)
    assert table.applied() == [d.isoformat() for d in jobs.SNAPSHOTS[:2]]
    resumed = od.apply_order_snapshots(spark, orders, jobs.SNAPSHOTS, table)
    assert bag(resumed.collect()) == full
    assert len(table.log()) == 4
    # An older snapshot merged again under a new tag never replaces newer rows.
    table.merge("replay-2026-09-28", od.snapshot_rows(orders, dt.date(2026, 9, 28)), od.upsert_snapshot)
    assert bag(table.read().collect()) == full


def test_order_ingest_rerun_replaces_only_its_day(spark, odd):
    orders = Tables(spark, odd).order_detail
    table, bad = new_location(spark, "orders"), new_location(spark, "orders_bad")
    first = od.ingest_order_snapshot(spark, orders, dt.date(2026, 9, 30), table, bad).count()
    od.ingest_order_snapshot(spark, orders, dt.date(2026, 10, 1), table, bad)
    again = od.ingest_order_snapshot(spark, orders, dt.date(2026, 10, 1), table, bad).count()
    stored = spark.read.parquet(table)
    assert stored.where("d = DATE'2026-09-30'").count() == first
    assert stored.where("d = DATE'2026-10-01'").count() == again
    quarantined = spark.read.parquet(bad)
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons and reasons <= {"missing orderid", "missing orderdate", "orderdate after snapshot",
                                   "unknown orderstatus"}
    raw = orders.where("d = DATE'2026-10-01'").count()
    assert quarantined.where("d = DATE'2026-10-01'").count() + again <= raw


def test_repaired_product_ids_and_listings(spark):
    day = lambda n: dt.date(2026, 9, n)
    texts = ["7", " 007 ", "0", "000", "", None, "7a", "\t7", "7\n", "９", "-7", "1" * 18, "0" + "1" * 19, "8"]
    orders = [(i, pkg, None, "u", day(10), "已成交", day(30)) for i, pkg in enumerate(texts)]
    orders += [(20, "7", None, "u", day(2), "已成交", day(30)), (21, "7", None, "u", day(10), "已成交 ", day(30))]
    listings = [(7, "n", "L", "c", "p", "2", day(5)), (7, "n", "L", "c", None, "4", day(5)), (7, "n", "X", "c", "p", "1", day(12)),
                (8, "n", "L", "c", "p", "1", day(12))]
    out = od.repaired_orders(spark.createDataFrame(orders, SCHEMAS["order_detail"]),
                             spark.createDataFrame(listings, SCHEMAS["product_daily"]), day(30), day(1), day(29))
    got = {r.orderid: tuple(r)[4:] for r in out.collect()}
    seven, none = (7, "L", "c", None, "4", 6), (None,) * 5
    assert got == {0: seven, 1: seven, **{i: (None, *none) for i in (*range(2, 11), 12)}, 11: (int("1" * 18), *none),
                   13: (8, *none), 20: (7, *none)}
