import datetime as dt

import pytest

from tourlens import jobs
from tourlens.plans import products as pr
from tourlens.plans import products_sql as ref
from tourlens.session import new_location
from tourlens.sources.tables import Tables

from .conftest import assert_same

CASES = [
    (jobs.segment_product_days, ref.SEGMENT_PRODUCT_DAYS_SQL),
    (jobs.product_attribute_history, ref.PRODUCT_ATTRIBUTE_HISTORY_SQL),
    (jobs.level_grade_decode, ref.LEVEL_GRADE_DECODE_SQL),
    (jobs.product_low_grade_share, ref.PRODUCT_LOW_GRADE_SHARE_SQL),
    (jobs.product_name_drop_right, ref.PRODUCT_NAME_DROP_RIGHT_SQL),
    (jobs.product_conversion_daily, ref.PRODUCT_CONVERSION_DAILY_SQL),
    (jobs.ingest_product_snapshot, ref.INGEST_PRODUCT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_rerun_replaces_only_its_day(spark, odd):
    products = Tables(spark, odd).product_daily
    table, bad = new_location(spark, "p"), new_location(spark, "q")
    first = pr.ingest_product_snapshot(spark, products, dt.date(2026, 9, 30), table, bad).collect()
    pr.ingest_product_snapshot(spark, products, dt.date(2026, 10, 1), table, bad)
    again = pr.ingest_product_snapshot(spark, products, dt.date(2026, 10, 1), table, bad).collect()
    stored = spark.read.parquet(table)
    assert stored.where("d = DATE'2026-09-30'").count() == len(first)
    assert stored.where("d = DATE'2026-10-01'").count() == len(again)
    reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"missing productid", "missing producttype", "unknown productlevel", "conflicting rows"}
    assert reasons


def test_drop_right_counts_code_points(spark):
    # Made-up names for the test: ASCII, CJK, a name shorter than the cut, and an emoji.
    df = spark.createDataFrame([("abc!",), ("跟团游A",), ("x",), ("ab😀c",)], "productname string")
    got = {r.productname: r.short_name for r in pr.name_drop_right(df, 2).collect()}
    assert got == {"abc!": "ab", "跟团游A": "跟团", "x": "", "ab😀c": "ab"}
