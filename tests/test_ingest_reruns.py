"""Rerunning an ingest replaces its day in both tables, also when one of them gets nothing."""

import datetime as dt

from tourlens.plans import orders as od
from tourlens.plans import products as pr
from tourlens.session import new_location
from tourlens.sources.tables import SCHEMAS

DAY = dt.date(2026, 10, 1)


def runs(spark, ingest, table, good, bad):
    """Rows kept and rows in quarantine after ingesting both rows, the good one, and the bad one."""
    clean, quarantine = new_location(spark, "clean"), new_location(spark, "quarantine")
    out = []
    for rows in ([good, bad], [good], [bad]):
        kept = ingest(spark, spark.createDataFrame(rows, SCHEMAS[table]), DAY, clean, quarantine)
        out.append((kept.count(), spark.read.parquet(quarantine).count()))
    return out


def test_product_ingest(spark):
    good = (1, "p", "L", "国内旅游", "跟团游", "1", DAY)
    assert runs(spark, pr.ingest_product_snapshot, "product_daily", good, (None, *good[1:])) == [(1, 1), (1, 0), (0, 1)]


def test_order_ingest(spark):
    good = (1, "1", "app", "u", DAY, "已成交", DAY)
    assert runs(spark, od.ingest_order_snapshot, "order_detail", good, (*good[:5], "?", DAY)) == [(1, 1), (1, 0), (0, 1)]
