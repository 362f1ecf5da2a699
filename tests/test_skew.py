"""Hot keys: a third of the rows on one key or one repeated row."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tourlens.config import AnalysisParams
from tourlens.plans import preference
from tourlens.plans.views import sorted_views
from tourlens.sources.tables import SCHEMAS, Tables

from .conftest import bag, without_broadcast


@pytest.fixture()
def no_coalesce(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_copies_spread_over_sort_tasks(spark, no_coalesce):
    # Made-up views: 20,000 distinct rows plus 10,000 copies of one row.
    distinct = spark.range(20_000).select(
        F.concat(F.lit("u"), (F.col("id") % 997).cast("string")).alias("uid"), (F.col("id") % 50).alias("productid"),
        F.date_add(F.lit(dt.date(2026, 9, 1)), (F.col("id") % 10).cast("int")).alias("d"),
        F.to_timestamp_ntz(F.lit("2026-09-01 10:00:00")).alias("vtime"))
    copies = spark.range(10_000).select(F.lit("hot").alias("uid"), F.lit(7).cast("bigint").alias("productid"),
                                        F.lit(dt.date(2026, 9, 5)).alias("d"),
                                        F.to_timestamp_ntz(F.lit("2026-09-05 10:00:00")).alias("vtime"))
    views = distinct.unionByName(copies).repartition(8)
    out = sorted_views(views)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.5 * 30_000
    rows = out.collect()
    keys = [(r.d, r.vtime, r.uid, r.productid) for r in rows]
    assert keys == sorted(keys) and len(rows) == 30_000


def test_hot_buyer_same_counts_on_both_paths(spark):
    # Made-up tables: one buyer owns a third of all views; two other buyers and background traffic.
    base = tempfile.mkdtemp(prefix="tourlens-skew-")
    day = dt.date(2026, 9, 25)
    products = [(p, f"p{p}", "L", "国内旅游", ["跟团游", "私家团", "当地参团"][p % 3], str(2 ** (p % 4)),
                 day + dt.timedelta(days=k)) for p in range(1, 10) for k in range(-8, 2)]
    orders = [(i, str(i), "app", u, day, "已成交", dt.date(2026, 9, 30)) for i, u in ((1, "hot"), (2, "b"), (3, "c"))]
    views = []
    for i in range(3000):
        views.append(("hot", 1 + i % 9, day - dt.timedelta(days=i % 7), dt.datetime(2026, 9, 20, 12)))
    for i in range(6000):
        views.append((["b", "c", "x", "y"][i % 4], 1 + i % 9, day - dt.timedelta(days=i % 5),
                      dt.datetime(2026, 9, 20, 12)))
    for name, rows in [("product_daily", products), ("order_detail", orders), ("product_views", views)]:
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(4).write.parquet(f"{base}/{name}.parquet")
    t = Tables(spark, base)
    params = AnalysisParams()
    small = preference.view_distribution(spark, t, ["2026-10-01"], params).collect()
    large = without_broadcast(spark, lambda: preference.view_distribution(spark, t, ["2026-10-01"], params).collect())
    assert bag(small) == bag(large)
    hot = sum(r.views for r in small if r.uid == "hot")
    assert hot == sum(1 for v in views if v[0] == "hot" and v[1] != 1)
