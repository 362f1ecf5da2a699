"""Cleansing: completed segment orders of the last 90 days, minus fraud and agents.

Orders of the snapshot T-1 placed on T-91..T-2 are joined to the segment product
version of their order day. Click-farming rows of the same snapshot, order window
and segment mark fraud days; travel agents are users flagged ``'1'`` in that
snapshot. The removals are anti-joins on (user, day) or user, so an order with a
NULL user always survives. Fraud and agent tables are small next to orders, and
adaptive execution broadcasts them when their measured size allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RUN_DATE, SEGMENT_PATTERNS, AnalysisParams
from ..operators.joins import flag_matches, join_as_of
from ..sources.tables import Tables
from . import preference as pref
from .feed import price_versions

CLEANSING = AnalysisParams(order_days=90, view_days=1)
CLEAN_COLUMNS = pref.ORDER_COLUMNS + pref.PRODUCT_COLUMNS + ["effday"]


def _run(spark: SparkSession, as_of, params: AnalysisParams) -> pref.Run:
    return pref.Run(spark, [as_of], params)


def segment_order_rows(spark: SparkSession, tables: Tables, as_of=RUN_DATE,
                       params: AnalysisParams = CLEANSING) -> tuple[pref.Run, DataFrame]:
    run = _run(spark, as_of, params)
    return run, pref.segment_orders(tables.order_detail, tables.product_daily, run)


def clean_orders(spark: SparkSession, tables: Tables, as_of=RUN_DATE, scope: str = "first_day",
                 params: AnalysisParams = CLEANSING) -> DataFrame:
    """Cleansed orders: seven order columns, four product columns and ``effday``.

    ``scope`` chooses the fraud removal: ``first_day`` (each user's earliest
    qualifying fraud day), ``all_days`` or ``user`` (every order of a fraud user).
    Repeated rows are kept.
    """
    run, joined = segment_order_rows(spark, tables, as_of, params)
    out = pref.clean(joined, tables.fraud_orders, tables.agent_flags, run, scope)
    return out.select(*CLEAN_COLUMNS)


def exclusion_reasons(spark: SparkSession, tables: Tables, as_of=RUN_DATE,
                      params: AnalysisParams = CLEANSING) -> DataFrame:
    """Every joined order row with 0/1 flags for the rules that would remove it.

    fraud_first_day: the user's earliest qualifying fraud day; fraud_any_day: any
    qualifying fraud day; agent: the user is a flagged agent. The flag tables hold
    each key once, so the left joins never repeat an order row.
    """
    run, joined = segment_order_rows(spark, tables, as_of, params)
    first = pref.fraud_days(tables.fraud_orders, run, first_day_only=True)
    every = pref.fraud_days(tables.fraud_orders, run, first_day_only=False)
    agents = pref.agent_users(tables.agent_flags, run)
    out = flag_matches(joined, first, ["as_of", "uid", "orderdate"], "fraud_first_day")
    out = flag_matches(out, every, ["as_of", "uid", "orderdate"], "fraud_any_day")
    out = flag_matches(out, agents, ["as_of", "uid"], "agent")
    return out.select("orderid", "uid", "orderdate", *(F.col(c).cast("int").alias(c) for c in
                                                       ("fraud_first_day", "fraud_any_day", "agent")))


def orders_per_user(clean: DataFrame) -> DataFrame:
    """Clean orders per user; a NULL user is one group."""
    return clean.groupBy("uid").agg(F.count(F.lit(1)).alias("orders"))


def repeat_buyers(clean: DataFrame, min_orders: int = 2) -> DataFrame:
    """Known users with at least ``min_orders`` clean order rows."""
    return orders_per_user(clean.where(F.col("uid").isNotNull())).where(F.col("orders") >= min_orders)


def pattern_alternatives(clean: DataFrame, patterns: Iterable[str] = SEGMENT_PATTERNS) -> DataFrame:
    """Each clean order row paired with every listed pattern it did not buy.

    The pattern list is a constant array exploded per row, so no join is needed.
    """
    arr = F.array(*[F.lit(p) for p in patterns])
    alt = F.explode(F.filter(arr, lambda p: p != F.col("productpattern")))
    return clean.select("orderid", "uid", F.col("productpattern").alias("bought"), alt.alias("alternative"))


def daily_order_funnel(spark: SparkSession, tables: Tables, as_of=RUN_DATE,
                       params: AnalysisParams = CLEANSING) -> DataFrame:
    """Per order day: completed orders, those on segment products, and those left clean."""
    run = _run(spark, as_of, params)
    b = run.bounds
    completed = (tables.order_detail
                 .where(F.col("d").isin(run.snapshots))
                 .where(F.col("orderstatus").isin(*params.statuses))
                 .where(F.col("orderdate").between(F.lit(b["order_start_min"]), F.lit(b["order_end_max"])))
                 .groupBy("orderdate").agg(F.count(F.lit(1)).alias("completed")))
    reasons = exclusion_reasons(spark, tables, as_of, params)
    kept = (F.col("fraud_first_day") == 0) & (F.col("agent") == 0)
    seg = reasons.groupBy("orderdate").agg(F.count(F.lit(1)).alias("segment"),
                                           F.count_if(kept).alias("clean"))
    zero = F.lit(0).cast("bigint")
    return completed.join(seg, "orderdate", "left").select(
        "orderdate", "completed", F.coalesce("segment", zero).alias("segment"),
        F.coalesce("clean", zero).alias("clean"))


def agent_order_share_daily(spark: SparkSession, tables: Tables, as_of=RUN_DATE,
                            params: AnalysisParams = CLEANSING) -> DataFrame:
    """Per order day: segment order rows, those placed by flagged agents, and their share."""
    reasons = exclusion_reasons(spark, tables, as_of, params)
    daily = reasons.groupBy("orderdate").agg(F.count(F.lit(1)).alias("segment"),
                                             F.sum("agent").cast("bigint").alias("agent_orders"))
    return daily.withColumn("agent_share", F.try_divide(F.col("agent_orders").cast("double"), F.col("segment")))


def booking_value_daily(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Per order day and pattern: clean orders, those with a supplier price, and their value.

    An order has the newest usable price published for its product up to the order day.
    Orders are counted per product, day and pattern first, so a best-seller adds a few
    rows a day to its product's time line.
    """
    counted = clean.groupBy("productid", "orderdate", "productpattern").agg(F.count(F.lit(1)).alias("n"))
    priced = join_as_of(counted, price_versions(feed), "productid", "orderdate", "d", "price")
    has_price = F.col("price").isNotNull()
    return priced.groupBy("orderdate", "productpattern").agg(
        F.sum("n").alias("orders"),
        F.sum(F.when(has_price, F.col("n")).otherwise(0)).alias("priced_orders"),
        F.sum(F.when(has_price, F.col("n") * F.col("price")).otherwise(0)).alias("booked_value"))


def sql_report(query: str, **tables: DataFrame) -> DataFrame:
    """The result of SQL text over DataFrames, which the text names in braces: ``FROM {orders}``.

    The names hold for this one statement; none stays in the session.
    """
    return next(iter(tables.values())).sparkSession.sql(query, **tables)
