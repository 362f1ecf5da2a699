"""Streaming jobs on a small landing folder built by the test, stopped and restarted."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tourlens.sources.stream_table import StreamTable
from tourlens.sources.tables import SCHEMAS
from tourlens.streaming import views as sv
from tourlens.streaming import visits as vs
from tourlens.streaming.views import run_until_idle

from .conftest import bag

# Made-up views for the test: identified, blank, NULL and space-only users, a NULL
# product, a repeated row and a late row whose view time is before its log day.
WAVE_1 = [
    ("u1", 1, "2026-09-01", "2026-09-01 10:00:00"),
    ("u1", 1, "2026-09-01", "2026-09-01 10:00:00"),
    ("", 1, "2026-09-01", "2026-09-01 11:00:00"),
    (None, 2, "2026-09-01", "2026-09-01 12:00:00"),
    ("u2", None, "2026-09-01", "2026-09-01 13:00:00"),
]
WAVE_2 = [
    ("u2", 2, "2026-09-02", "2026-08-31 23:59:00"),
    (" ", 1, "2026-09-02", "2026-09-02 08:00:00"),
    ("U1", 1, "2026-09-02", "2026-09-02 09:00:00"),
]
PRODUCTS = [
    (1, "n1", "L", "国内旅游", "跟团游", "2", "2026-09-02"),
    (1, "n1", "L", "国内旅游", "跟团游", "2", "2026-09-02"),
    (1, "n1", "L", "国内旅游", "私家团", "4", "2026-09-03"),
    (2, "n2", "X", "国内旅游", "跟团游", "8", "2026-09-02"),
]


def _views(spark, rows):
    df = spark.createDataFrame(rows, "uid string, productid bigint, d string, vtime string")
    return df.select("uid", "productid", F.to_date("d").alias("d"),
                     F.to_timestamp_ntz(F.col("vtime")).alias("vtime"))


def _products(spark):
    df = spark.createDataFrame(PRODUCTS, "productid bigint, productname string, producttype string, "
                                         "productcategory string, productpattern string, productlevel string, d string")
    return df.withColumn("d", F.to_date("d"))


def _run(spark, start):
    base = tempfile.mkdtemp(prefix="tourlens-stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "checkpoint"))
    _views(spark, WAVE_1).repartition(2).write.mode("append").parquet(landing)
    sv.run_until_idle(start(landing, out, ckpt))
    _views(spark, WAVE_2).repartition(2).write.mode("append").parquet(landing)
    sv.run_until_idle(start(landing, out, ckpt))
    # A third start on the same checkpoint finds nothing new.
    sv.run_until_idle(start(landing, out, ckpt))
    return out


def test_ingest_lands_each_row_once_and_flags_late(spark):
    out = _run(spark, lambda landing, o, c: sv.start_ingest(spark, landing, o, c, every="1 second",
                                                            max_files_per_trigger=1))
    got = bag(sv.read_output(spark, out, sv.LANDED_SCHEMA).select("uid", "productid", "d", "vtime", "late").collect())
    everything = _views(spark, WAVE_1 + WAVE_2)
    want = bag(sv.flag_late(everything).collect())
    assert got == want
    assert sum(n for row, n in got.items() if row[4] == 1) == 1
    assert os.path.isdir(os.path.join(out, "d=2026-09-01"))


def test_ingest_writes_few_files_per_day(spark):
    base = tempfile.mkdtemp(prefix="tourlens-stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "checkpoint"))
    # Made-up views of two days, mixed in twelve files.
    rows = [(f"u{i}", i, f"2026-09-0{1 + i % 2}", f"2026-09-0{1 + i % 2} 10:00:00") for i in range(240)]
    _views(spark, rows).repartition(12).write.parquet(landing)
    sv.run_until_idle(sv.start_ingest(spark, landing, out, ckpt, every="1 second", files_per_day=2))
    for day in ("2026-09-01", "2026-09-02"):
        files = [f for f in os.listdir(os.path.join(out, f"d={day}")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2
    assert sv.read_output(spark, out, sv.LANDED_SCHEMA).count() == 240


def test_enrich_equals_batch(spark):
    products = _products(spark)
    out = _run(spark, lambda landing, o, c: sv.start_enrich(spark, landing, products, o, c, every="1 second",
                                                            max_files_per_trigger=1))
    got = bag(sv.read_enriched(spark, out).collect())
    want = bag(sv.enrich(_views(spark, WAVE_1 + WAVE_2), products).collect())
    assert got == want
    # u1's two identical views each meet the repeated product row: four rows.
    assert sum(n for row, n in got.items() if row[0] == "u1") == 4


def test_running_counts_survive_restart(spark):
    out = _run(spark, lambda landing, o, c: sv.start_daily_counts(spark, landing, o, c, every="1 second",
                                                                  max_files_per_trigger=1))
    got = bag(sv.read_daily_counts(spark, out).collect())
    want = bag(sv.running_counts(_views(spark, WAVE_1 + WAVE_2)).collect())
    assert got == want
    assert got[(dt.date(2026, 9, 1), 1, 3, 2)] == 1


def test_abandoned_bookings_in_any_order_of_arrival(spark):
    # Made-up visits: (session, user, page type, product, minute).
    rows = [(1, "ann", "order", 7, 1), (1, "ann", "order", 7, 1), (1, "bob", "order", 7, 0), (1, "bob", "order", 8, 2),
            (1, None, "pay", 8, 1), (2, "", "order", 7, 3), (3, None, "order", 9, 4), (3, "carl", "order", 9, 2),
            (4, "dora", "ORDER", 7, 1), (4, "dora", "pay", 7, 1), (5, "eve", "order", None, 1), (6, " ", "order", 7, 5),
            (7, "fay", "order", 1, 9), (7, "fay", "pay", 1, 1)]
    at = lambda minute: dt.datetime(2026, 9, 1, 10, minute)
    visits = [(s, u, kind, p, None, dt.date(2026, 9, 1), at(m)) for s, u, kind, p, m in rows]
    want = {(1, 7, "bob", at(1)), (3, 9, "carl", at(4)), (6, 7, " ", at(5))}
    for order in (visits, visits[::-1]):
        base = tempfile.mkdtemp(prefix="tourlens-stream-test-")
        landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "checkpoint"))
        for i in range(0, len(order), 5):  # a restart for every wave, and merges in between
            spark.createDataFrame(order[i:i + 5], SCHEMAS["page_visits"]).repartition(2).write.mode("append").parquet(landing)
            run_until_idle(vs.start_abandoned_bookings(spark, landing, out, ckpt, "1 second", 1, merge_every=2))
        assert {tuple(r) for r in vs.abandoned_bookings(spark, out).collect()} == want
        assert StreamTable(spark, out, vs.FORMS_SCHEMA, ["sessionid", "productid"]).base.applied()
