"""Reports over the view log: daily counts, distinct viewers, per-user and per-product stats.

The view log is the largest table and is skewed: one agent account holds about a
tenth of the rows and one product a few percent. Every report here therefore
aggregates with map-side partial aggregation before it shuffles (Spark does this
for every ``groupBy``). Joins on a user key meet views already counted per user
and day; joins on a product-day key either meet counted views or are followed
by an aggregate that reshuffles anyway, so adaptive execution may split a hot
product-day without adding an exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AGENT_FLAG, SEGMENT_PATTERNS
from ..functions.dates import elapsed_units
from ..operators.aggregates import argmax_row, collect_sorted
from ..operators.segment import segment_products
from ..sources.tables import day, identified, scan_date_range, scan_snapshot


def daily_view_counts(views: DataFrame, products: DataFrame) -> DataFrame:
    """Per view day: all views, identified views, identified views of segment products.

    Views are first counted per (product, day); those counts meet the distinct
    segment (product, day) keys, so the join size follows the catalogue, not traffic.
    """
    per_key = views.groupBy("productid", "d").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(identified("uid")).alias("ident"))
    keys = (segment_products(products).select("productid", F.col("effday").alias("d")).distinct()
            .withColumn("in_segment", F.lit(True)))
    joined = per_key.join(keys, ["productid", "d"], "left")
    return joined.groupBy("d").agg(
        F.sum("total").alias("views_total"),
        F.sum("ident").alias("views_identified"),
        F.coalesce(F.sum(F.when(F.col("in_segment"), F.col("ident"))), F.lit(0)).cast("bigint")
        .alias("views_segment"))


def agent_view_share_daily(views: DataFrame, flags: DataFrame, snapshot) -> DataFrame:
    """Per view day: identified views and the share coming from flagged agent accounts.

    Identified views are counted per (day, user) first, which folds a hot agent
    account into one row per day before the join with the agent keys.
    """
    per_user = views.groupBy("d", "uid").agg(F.count(F.lit(1)).alias("n"))
    agents = (scan_snapshot(flags, snapshot).where(F.col("value") == F.lit(AGENT_FLAG))
              .select(F.col("key").alias("uid")).distinct().withColumn("agent", F.lit(True)))
    joined = per_user.join(agents, "uid", "left")
    known = identified("uid")
    zero = F.lit(0).cast("bigint")
    daily = joined.groupBy("d").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), zero).alias("identified"),
        F.coalesce(F.sum(F.when(known & F.col("agent"), F.col("n"))), zero).alias("agent_views"))
    return daily.select("d", "identified", "agent_views",
                        F.try_divide(F.col("agent_views").cast("double"), F.col("identified")).alias("agent_share"))


def _identified_product_views(views: DataFrame) -> DataFrame:
    return views.where(identified("uid") & F.col("productid").isNotNull())


def distinct_viewers_per_product(views: DataFrame) -> DataFrame:
    """Exact distinct identified users per (day, product)."""
    return _identified_product_views(views).groupBy("d", "productid").agg(
        F.count_distinct("uid").alias("viewers"))


def distinct_viewers_per_product_approx(views: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct identified users per (day, product) from HLL sketches.

    With ``lg_config_k`` = 12 the relative standard error is about 1.6%; the sketch
    counts small sets exactly. The per-day sketches can be stored and merged with
    ``hll_union_agg`` for longer windows without rereading the views.
    """
    return _identified_product_views(views).groupBy("d", "productid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).alias("viewers"))


def viewer_sketches(views: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (day, product): an HLL sketch of its identified viewers (binary), for storing.

    Stored daily, the sketches answer distinct-viewer questions over any span of
    days with ``viewers_over_days`` without reading the views again.
    """
    return _identified_product_views(views).groupBy("d", "productid").agg(
        F.hll_sketch_agg("uid", lg_config_k).alias("sketch"))


def viewers_over_days(sketches: DataFrame, start, end) -> DataFrame:
    """Approximate distinct identified viewers per product over ``start``..``end``, from stored sketches."""
    span = scan_date_range(sketches, start, end)
    return span.groupBy("productid").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"))


def views_per_user_quantiles_approx(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: identified users and approximate 50th, 90th, 99th percentiles of their views.

    ``percentile_approx`` returns values seen in the data, with a rank error of at
    most 1/``accuracy`` of the users.
    """
    per_user = views.where(identified("uid")).groupBy("d", "uid").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    out = per_user.groupBy("d").agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return out.select("d", "users", *(F.col("q")[i].cast("bigint").alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))))


def peak_view_hour_per_product(views: DataFrame) -> DataFrame:
    """Per product: the hour of day with the most views (ties to the earlier hour) and its views."""
    per_hour = (views.where(F.col("productid").isNotNull())
                .groupBy("productid", F.hour("vtime").alias("hour")).agg(F.count(F.lit(1)).alias("views")))
    return argmax_row(per_hour, ["productid"], "views", "hour").select("productid", "hour", "views")


def product_daily_view_stats(views: DataFrame) -> DataFrame:
    """Per product: total views, the busiest day's views, active days, rows with a user."""
    per_day = views.where(F.col("productid").isNotNull()).groupBy("productid", "d").agg(
        F.count(F.lit(1)).alias("n"), F.count("uid").alias("with_uid"))
    return per_day.groupBy("productid").agg(
        F.sum("n").alias("total_views"), F.max("n").alias("max_daily_views"),
        F.count(F.lit(1)).alias("active_days"), F.sum("with_uid").alias("uid_rows"))


def top_product_per_day(views: DataFrame) -> DataFrame:
    """The most viewed product of each day; a tie goes to the smallest product id."""
    per_product = views.where(F.col("productid").isNotNull()).groupBy("d", "productid").agg(
        F.count(F.lit(1)).alias("views"))
    return argmax_row(per_product, ["d"], "views", "productid").select("d", "productid", "views")


def user_day_viewed_products(views: DataFrame) -> DataFrame:
    """Per (user, day): the view count and the ascending product ids, repeats kept, comma-joined.

    The list gathered per (user, day) holds one entry per distinct product, never
    one per view (see ``collect_sorted``), which bounds what a hot account gathers.
    """
    return collect_sorted(_identified_product_views(views), ["uid", "d"], "productid", ",",
                          count_name="views", list_name="products")


def distinct_user_product_pairs(views: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs with the first view day and the number of views."""
    return _identified_product_views(views).groupBy("uid", "productid").agg(
        F.min("d").alias("first_d"), F.count(F.lit(1)).alias("views"))


def user_view_span(views: DataFrame) -> DataFrame:
    """Per identified user: first and last view time and the time between them in five units."""
    per_user = views.where(identified("uid")).groupBy("uid").agg(
        F.min("vtime").alias("first_view"), F.max("vtime").alias("last_view"))
    units = elapsed_units(F.col("first_view"), F.col("last_view"))
    return per_user.select("uid", "first_view", "last_view", *(c.alias(n) for n, c in units.items()))


def sorted_views(views: DataFrame) -> DataFrame:
    """The whole view log in ascending (day, time, user, product) order, by a range-partitioned sort.

    Rows equal in all four columns are interchangeable, so a row id is the last
    sort key: range partitioning can then split even a run of identical rows (a
    group of repeated copies) over several tasks instead of sorting it in one.
    """
    order = [F.col("d").asc(), F.col("vtime").asc(), F.col("uid").asc_nulls_first(),
             F.col("productid").asc_nulls_first(), F.col("_row").asc()]
    rows = views.select("uid", "productid", "d", "vtime", F.monotonically_increasing_id().alias("_row"))
    return rows.orderBy(*order).drop("_row")


def latest_views(views: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent views in a total order (a per-partition top-n, then a merge)."""
    order = [F.col("vtime").desc(), F.col("uid").asc_nulls_first(), F.col("productid").asc_nulls_first(),
             F.col("d").desc()]
    return views.select("uid", "productid", "d", "vtime").orderBy(*order).limit(n)


def segment_view_counts(views: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Identified views of segment products in ``start``..``end``, per (user, pattern).

    The views meet the catalogue of their day first and are then counted per
    (user, pattern); partial aggregation leaves at most six rows per user and
    partition for the final shuffle. A hot (product, day) key can be split by the
    adaptive skew-join rule because the aggregate reshuffles anyway. A view that
    matches two product rows counts twice.
    """
    v = (scan_date_range(views, start, end).where(identified("uid") & F.col("productid").isNotNull())
         .select("uid", "productid", "d"))
    one = dt.timedelta(days=1)
    p = (segment_products(scan_date_range(products, day(start) + one, day(end) + one))
         .select("productid", F.col("effday").alias("d"), F.col("productpattern").alias("pattern")))
    return v.join(p, ["productid", "d"]).groupBy("uid", "pattern").agg(F.count(F.lit(1)).alias("views"))


def user_pattern_view_pivot(counts: DataFrame, patterns: Iterable[str] = SEGMENT_PATTERNS) -> DataFrame:
    """One column of views per listed pattern (0 when none), and their total."""
    patterns = list(patterns)
    cols = [F.coalesce(F.sum(F.when(F.col("pattern") == F.lit(p), F.col("views"))), F.lit(0)).cast("bigint")
            .alias(f"views_{i}") for i, p in enumerate(patterns, start=1)]
    out = counts.groupBy("uid").agg(*cols)
    total = sum((F.col(f"views_{i}") for i in range(2, len(patterns) + 1)), F.col("views_1"))
    return out.withColumn("total_views", total).where(F.col("total_views") > 0)


def user_top_patterns(pivot: DataFrame, patterns: Iterable[str] = SEGMENT_PATTERNS) -> DataFrame:
    """Every most-viewed pattern per user, ties kept, with the number of top patterns.

    Works on the pivot row: the fixed list of (pattern, views) pairs is filtered to
    the maximum, so no window or second shuffle is needed.
    """
    patterns = list(patterns)
    pairs = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"views_{i}").alias("views"))
                      for i, p in enumerate(patterns, start=1)])
    top = F.array_max(F.transform(pairs, lambda x: x["views"]))
    winners = F.filter(pairs, lambda x: (x["views"] == top) & (x["views"] > 0))
    out = pivot.select("uid", winners.alias("w"))
    return out.select("uid", F.explode("w").alias("t"), F.size("w").cast("bigint").alias("n_top")).select(
        "uid", "t.pattern", "t.views", "n_top")
