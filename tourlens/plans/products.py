"""Reports and maintenance jobs over the daily product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..config import COMPLETED, LEVEL_CODES
from ..functions.levels import decode_level, indicator_below
from ..functions.text import drop_right
from ..operators.segment import segment_products
from ..sources.tables import SCHEMAS, day, identified, scan_date_range, scan_snapshot
from ..sources.writers import read_partitioned, write_day, write_partitions

ATTRIBUTES = ["producttype", "productcategory", "productpattern", "productlevel"]
SEGMENT_DAYS_SCHEMA = ("productid BIGINT, productcategory STRING, productpattern STRING, "
                       "productlevel STRING, effday DATE")


def segment_product_days(products: DataFrame) -> DataFrame:
    """Segment products by effective day (partition d describes d - 1); repeats kept."""
    return segment_products(products).select("productid", "productcategory", "productpattern",
                                             "productlevel", "effday")


def write_segment_product_days(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Materializes the segment dimension partitioned by ``effday`` and reads it back."""
    write_partitions(segment_product_days(products), path, ["effday"])
    return read_partitioned(spark, path, SEGMENT_DAYS_SCHEMA)


def attribute_history(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versioned history of product attributes, and the conflicting product-days.

    A product-day whose rows disagree on the four attributes is a conflict; it is
    returned separately and skipped. A version starts at a product's first day
    and at every day whose attributes differ from the previous remaining day
    (NULL equals NULL); missing days do not split a version.

    Rows are first reduced to one per product-day (partial aggregation folds
    repeated copies before the shuffle); only those rows, at most one per product
    and day, are then partitioned by product for the window that numbers the
    versions, and the per-version aggregate reuses that partitioning.
    """
    attrs = F.struct(*ATTRIBUTES)
    per_day = products.groupBy("productid", "d").agg(F.min(attrs).alias("lo"), F.max(attrs).alias("hi"))
    conflict = ~F.col("lo").eqNullSafe(F.col("hi"))
    conflicts = per_day.where(conflict).select("productid", "d")
    days = per_day.where(~conflict).select("productid", "d", F.col("lo").alias("a"))
    w = Window.partitionBy("productid").orderBy("d")
    starts = days.withColumn("prev", F.lag("a").over(w)).withColumn(
        "start", F.when(F.col("prev").isNull() | ~F.col("a").eqNullSafe(F.col("prev")), 1).otherwise(0))
    versions = starts.withColumn("version", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    history = versions.groupBy("productid", "version").agg(
        F.min("d").alias("valid_from"), F.max("d").alias("valid_to"), F.first("a").alias("a"))
    return history.select("productid", "valid_from", "valid_to", "a.*"), conflicts


def level_grade_counts(products: DataFrame) -> DataFrame:
    """Rows per level code (NULL is one code) with the code's grade."""
    counts = products.groupBy("productlevel").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("productlevel", decode_level(F.col("productlevel")).alias("grade"), "rows")


def low_grade_share(products: DataFrame, below: int = 4) -> DataFrame:
    """Per catalogue day: rows, graded rows, rows graded below ``below`` and their share."""
    grade = decode_level(F.col("productlevel"))
    out = products.groupBy("d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(grade).alias("graded"),
        F.coalesce(F.sum(indicator_below(grade, below)), F.lit(0)).cast("bigint").alias("low"))
    return out.withColumn("low_share", F.try_divide(F.col("low").cast("double"), F.col("graded")))


def name_drop_right(products: DataFrame, n: int = 2) -> DataFrame:
    """Distinct product names with their last ``n`` characters removed."""
    names = products.where(F.col("productname").isNotNull()).select("productname").distinct()
    return names.select("productname", drop_right(F.col("productname"), n).alias("short_name"))


def conversion_daily(products: DataFrame, views: DataFrame, orders: DataFrame, start, end,
                     snapshot, status: str = COMPLETED) -> DataFrame:
    """Per segment product and effective day in ``start``..``end``: identified views,
    completed orders of ``snapshot`` placed that day, and orders / views.

    Views and orders are each reduced to one count per (product, day) before they
    meet the product keys, so both joins are on small, unique-key tables.
    """
    one = dt.timedelta(days=1)
    keys = (segment_products(scan_date_range(products, day(start) + one, day(end) + one))
            .select("productid", "effday").distinct())
    v = (scan_date_range(views, start, end).where(identified("uid") & F.col("productid").isNotNull())
         .groupBy("productid", F.col("d").alias("effday")).agg(F.count(F.lit(1)).alias("views")))
    o = (scan_snapshot(orders, snapshot).where(F.col("orderstatus") == F.lit(status))
         .where(F.col("orderdate").between(F.lit(day(start)), F.lit(day(end))))
         .groupBy("pkg", F.col("orderdate").alias("effday")).agg(F.count(F.lit(1)).alias("orders")))
    keyed = keys.withColumn("pkg", F.col("productid").cast("string"))
    j = keyed.join(v, ["productid", "effday"], "left").join(o, ["pkg", "effday"], "left")
    zero = F.lit(0).cast("bigint")
    views_n = F.coalesce(F.col("views"), zero)
    orders_n = F.coalesce(F.col("orders"), zero)
    return (j.select("productid", "effday", views_n.alias("views"), orders_n.alias("orders"))
            .where(F.col("views") + F.col("orders") > 0)
            .withColumn("conversion", F.try_divide(F.col("orders").cast("double"), F.col("views"))))


PRODUCT_COLUMNS = ["productid", "productname", "producttype", "productcategory", "productpattern",
                   "productlevel", "d"]


def validate_product_snapshot(snapshot: DataFrame, levels=LEVEL_CODES) -> tuple[DataFrame, DataFrame]:
    """Splits one catalogue partition into clean rows and quarantined rows with a reason.

    A row is invalid without a product id or type, or with a level outside the
    codes (NULL level is allowed). A product whose valid rows are not all identical
    is a conflict and all its rows are quarantined. Clean rows are distinct, at most
    one per product. One aggregate per product finds both the conflicts and the row.
    """
    reason = (F.when(F.col("productid").isNull(), F.lit("missing productid"))
              .when(F.col("producttype").isNull(), F.lit("missing producttype"))
              .when(F.col("productlevel").isNotNull() & ~F.col("productlevel").isin(list(levels)),
                    F.lit("unknown productlevel")))
    rows = snapshot.select(*PRODUCT_COLUMNS).withColumn("reason", reason)
    valid = rows.where(F.col("reason").isNull()).drop("reason")
    row = F.struct(*PRODUCT_COLUMNS)
    per_product = valid.groupBy("productid").agg(F.count_distinct(row).alias("k"), F.min(row).alias("r"))
    clean = per_product.where(F.col("k") == 1).select("r.*")
    conflicted = per_product.where(F.col("k") > 1).select("productid")
    quarantine = rows.where(F.col("reason").isNotNull()).unionByName(
        valid.join(conflicted, "productid", "left_semi").withColumn("reason", F.lit("conflicting rows")))
    return clean, quarantine


def ingest_product_snapshot(spark: SparkSession, products: DataFrame, d, table: str,
                            quarantine: str) -> DataFrame:
    """Validates partition ``d``, writes clean rows to ``table`` and bad rows to
    ``quarantine`` (both partitioned by d, replacing only that day), and returns the
    written partition."""
    clean, bad = validate_product_snapshot(scan_snapshot(products, d))
    write_day(clean, table, day(d))
    write_day(bad, quarantine, day(d))
    return scan_snapshot(read_partitioned(spark, table, SCHEMAS["product_daily"]), d).select(*PRODUCT_COLUMNS)


def price_changes(prices: DataFrame) -> DataFrame:
    """Prices that differ from the product's previous one: ``productid, d, old_price, new_price``.

    ``prices`` holds one ``price`` per ``productid`` and ``d``, as ``feed.price_versions`` gives them.
    """
    before = F.lag("price").over(Window.partitionBy("productid").orderBy("d"))
    return (prices.withColumn("old_price", before).where("old_price != price")
            .select("productid", "d", "old_price", F.col("price").alias("new_price")))


def price_change_effect(prices: DataFrame, views: DataFrame, orders: DataFrame, start, end, snapshot,
                        days: int = 7, status: str = COMPLETED) -> DataFrame:
    """Demand around each price change of ``start``..``end``: one row per product and day of change.

    Counts identified views and distinct orders of ``status`` in the ``days`` days before the change
    and in those from it on. Views are counted per product and day before they meet the changes.
    An order can appear in several rows, on several days, so orders are told apart by their id.
    """
    first, last = day(start) - dt.timedelta(days=days), day(end) + dt.timedelta(days=days - 1)
    changes = price_changes(prices).where(F.col("d").between(F.lit(day(start)), F.lit(day(end))))
    offset = F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    around = (changes.select("productid", "d", offset.alias("offset"))
              .select("productid", "d", F.date_add("d", F.col("offset")).alias("at"), (F.col("offset") < 0).alias("before")))

    viewed = (scan_date_range(views, first, last).where(identified("uid"))
              .groupBy("productid", F.col("d").alias("at")).agg(F.count("*").alias("n")))
    seen = around.join(viewed, ["productid", "at"]).groupBy("productid", "d").agg(
        F.sum(F.when(F.col("before"), F.col("n"))).alias("views_before"),
        F.sum(F.when(~F.col("before"), F.col("n"))).alias("views_after"))

    placed = (scan_date_range(scan_snapshot(orders, snapshot), first, last, day_col="orderdate")
              .where(F.col("orderstatus") == F.lit(status)).select("orderid", "pkg", F.col("orderdate").alias("at")).distinct())
    # Ids are distinct within a week first, which spreads the orders of a best-seller.
    booked = (around.withColumn("pkg", F.col("productid").cast("string")).join(placed, ["pkg", "at"])
              .select("productid", "d", "before", "orderid").distinct().groupBy("productid", "d").agg(
                  F.count_if("before").alias("orders_before"), F.count_if(~F.col("before")).alias("orders_after")))

    counts = ["views_before", "views_after", "orders_before", "orders_after"]
    return (changes.join(seen, ["productid", "d"], "left").join(booked, ["productid", "d"], "left")
            .select(*changes.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
