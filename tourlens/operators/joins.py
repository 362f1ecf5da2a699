"""Joins between orders, views, products, fraud rows and user flags.

None of these carries a broadcast hint on a side that grows with users or days:
adaptive execution measures both sides at run time and broadcasts only what is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger sides are shuffled
on the join keys, and a hot key (one agent account can hold a tenth of all views)
is split by the adaptive skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_orders_to_snapshot(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders joined to the product version of their order day.

    The product id is compared as decimal text with the order's ``pkg``, so ``'01'``
    or ``' 1'`` never match product 1. ``products`` must carry ``effday``. Every
    matching pair is one row: a repeated product row repeats the order.
    """
    p = products.withColumnRenamed("d", "product_d")
    cond = (orders["pkg"] == p["productid"].cast("string")) & (orders["orderdate"] == p["effday"])
    return orders.join(p, cond, "inner").drop("product_d")


def join_views_to_snapshot(views: DataFrame, products: DataFrame, day_col: str = "d") -> DataFrame:
    """Each view with the attributes of the product version of its day (``effday``)."""
    p = products.drop("d") if "d" in products.columns else products
    cond = (views["productid"] == p["productid"]) & (views[day_col] == p["effday"])
    return views.join(p, cond, "inner").drop(p["productid"])


def join_lookback(views: DataFrame, buyers: DataFrame, days: int,
                  exclude_bought: bool = True) -> DataFrame:
    """Views of the same user made 0 to ``days - 1`` days before the order day.

    An equi-join on ``uid`` with a band condition on the day; the order day itself
    counts. With ``exclude_bought`` views of the bought product (``bought_productid``)
    are dropped.
    """
    joined = views.join(buyers, "uid", "inner")
    cond = F.col("d").between(F.date_sub(F.col("orderdate"), days - 1), F.col("orderdate"))
    if exclude_bought:
        cond = cond & (F.col("productid") != F.col("bought_productid"))
    return joined.where(cond)


def exclude_fraud_days(orders: DataFrame, fraud_days: DataFrame, keys: list[str]) -> DataFrame:
    """Anti-join on ``keys`` (user and day, or user only); NULL keys never match."""
    return orders.join(fraud_days.select(*keys).distinct(), keys, "left_anti")


def exclude_flagged_users(orders: DataFrame, flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Removes every order of a flagged user."""
    return orders.join(flagged.select(*keys).distinct(), keys, "left_anti")


def flag_matches(df: DataFrame, other: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds ``name`` = 1 when ``keys`` occur in ``other``, else 0; rows are never repeated."""
    marks = other.select(*keys).distinct().withColumn(name, F.lit(1))
    return df.join(marks, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def join_fallback_key(left: DataFrame, right: DataFrame, key: tuple[str, str],
                      fallback: list[tuple[str, str]], how_name: str = "matched_by",
                      labels: tuple[str, str] = ("key", "fallback")) -> DataFrame:
    """Matches on ``key`` when the left key is set, otherwise on the fallback columns.

    Written as two disjoint equi-joins and a union, so both halves are hash or
    sort-merge joins; a single join with a CASE condition would be a nested loop.
    ``key`` and ``fallback`` pair a left column with a right column.
    """
    lk, rk = key
    with_key = left.where(F.col(lk).isNotNull())
    without = left.where(F.col(lk).isNull())
    first = with_key.join(right, with_key[lk] == right[rk], "inner").withColumn(how_name, F.lit(labels[0]))
    cond: Column | None = None
    for lc, rc in fallback:
        c = without[lc] == right[rc]
        cond = c if cond is None else cond & c
    second = without.join(right, cond, "inner").withColumn(how_name, F.lit(labels[1]))
    return first.unionByName(second)


def join_as_of(df: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, value: str) -> DataFrame:
    """Each row with the ``value`` of the newest version of its ``key`` at or before ``at``.

    ``versions`` holds one row per (``key``, ``valid_from``); a row without an earlier
    version gets NULL. Rows and versions form one time line per key, so the cost is that
    of sorting them, however many versions a key has. A key's time line lies in one task:
    count rows that are alike first, so that a busy key holds few.
    """
    cols = [F.col(c) for c in df.columns]
    lines = df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"),
                      F.struct(*cols).alias("_row"))
    news = versions.select(F.col(key).alias("_key"), F.col(valid_from).alias("_at"), F.lit(0).alias("_side"),
                           F.col(value).alias("_value"))
    w = Window.partitionBy("_key").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = lines.unionByName(news, allowMissingColumns=True)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(w)).where("_side = 1")
    return found.select("_row.*", F.col("_value").alias(value))


def join_compare(df: DataFrame, lookup: DataFrame, condition: Column, broadcast_rows: int = 100_000) -> DataFrame:
    """Inner join on a condition without equal keys, such as ``<`` or ``!=``.

    A ``lookup`` of at most ``broadcast_rows`` rows goes to every executor; a larger one
    meets ``df`` partition by partition.
    """
    small = lookup.limit(broadcast_rows + 1).count() <= broadcast_rows
    return df.join(lookup.hint("broadcast" if small else "shuffle_replicate_nl"), condition)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back: computed once, lineage cut, and the
    row count becomes cheap (Parquet footers)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
