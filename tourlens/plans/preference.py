"""Preference: do customers buy the kind of product they browsed in the week before?

The pipeline runs for a table of run dates at once (one row per ``as_of``), so a
single report, a backfill over many dates and a stored report history share one
plan. For each run date:

1. completed orders of the snapshot T-1 placed on T-1-N..T-2 are joined to the
   segment product version of their order day (ids compared as text);
2. users with exactly one joined row are kept (NULL users never qualify);
3. their identified views of 0..V-1 days before the order are joined to the
   segment product version of the view day and counted per viewed attribute;
4. per user, the bought attribute's views give a share flag (share >= threshold)
   and a top flag (the bought attribute ties for the most views).

The view table is scanned with its date and user filters pushed into Parquet
and first reduced to the buyers' views: the buyers are a small table, written
once (see ``lookback_counts``), so the
product join only meets the few view rows that survive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..config import AGENT_FLAG, LEVEL_CODES, AnalysisParams
from ..functions.dates import days_between, run_table, span, window_bounds
from ..operators.joins import (
    exclude_flagged_users,
    exclude_fraud_days,
    join_lookback,
    join_orders_to_snapshot,
    materialize,
)
from ..operators.aggregates import top_with_ties
from ..operators.segment import in_segment, segment_products
from ..session import new_location
from ..sources.tables import Tables, day, identified, scan_date_range
from ..sources.writers import write_partitions

ORDER_COLUMNS = ["orderid", "pkg", "serverfrom", "uid", "orderdate", "orderstatus", "d"]
PRODUCT_COLUMNS = ["productid", "producttype", "productcategory", "productpattern"]


class Run:
    """Run dates, their window table and the pruning bounds of every scan."""

    def __init__(self, spark: SparkSession, dates: Iterable, params: AnalysisParams):
        self.dates = sorted({day(x) for x in dates})
        self.params = params
        self.table = run_table(spark, self.dates, params.order_days, params.view_days)
        self.bounds = span(self.dates, params.order_days, params.view_days)
        self.snapshots = [day(x) - dt.timedelta(days=1) for x in self.dates]

    def segment(self, products: DataFrame) -> DataFrame:
        p = self.params
        scan = scan_date_range(products, self.bounds["product_start_min"], self.bounds["product_end_max"])
        return segment_products(scan, segment_type=p.segment_type, categories=p.categories,
                                patterns=p.patterns)


def segment_orders(orders: DataFrame, products: DataFrame, run: Run) -> DataFrame:
    """Orders of each run's statuses, snapshot and order window, joined to segment products.

    One row per (run, order row, product row) match, with the seven order columns,
    the product's type, category, pattern and level, and ``effday``.
    """
    b = run.bounds
    o = (orders.where(F.col("d").isin(run.snapshots))
         .where(F.col("orderstatus").isin(*run.params.statuses))
         .where(F.col("orderdate").between(F.lit(b["order_start_min"]), F.lit(b["order_end_max"]))))
    r = run.table
    o = o.join(r, (o["d"] == r["snapshot"]) & o["orderdate"].between(r["order_start"], r["order_end"]))
    o = o.select("as_of", *ORDER_COLUMNS)
    p = run.segment(products).select(*PRODUCT_COLUMNS, "productlevel", "effday")
    return join_orders_to_snapshot(o, p)


def fraud_days(fraud: DataFrame, run: Run, first_day_only: bool = True) -> DataFrame:
    """Qualifying fraud days per run and user: (as_of, uid, orderdate).

    Fraud rows of the run's snapshot, placed in its order window, with a segment
    category and pattern name. With ``first_day_only`` each user keeps only the
    earliest such day.
    """
    r = run.table
    f = fraud.where(in_segment(None, "productcategoryname", "productpatternname",
                               categories=run.params.categories, patterns=run.params.patterns))
    b = run.bounds
    f = f.where(F.col("uid").isNotNull() & F.col("d").isin(run.snapshots)
                & F.col("orderdate").between(F.lit(b["order_start_min"]), F.lit(b["order_end_max"])))
    f = f.join(r, (f["d"] == r["snapshot"]) & f["orderdate"].between(r["order_start"], r["order_end"]))
    f = f.select("as_of", "uid", "orderdate")
    if first_day_only:
        return f.groupBy("as_of", "uid").agg(F.min("orderdate").alias("orderdate"))
    return f.distinct()


def agent_users(flags: DataFrame, run: Run, flag_value: str = AGENT_FLAG) -> DataFrame:
    """Users flagged as travel agents in each run's snapshot: (as_of, uid)."""
    r = run.table
    a = flags.where((F.col("value") == F.lit(flag_value)) & F.col("d").isin(run.snapshots))
    a = a.join(r, a["d"] == r["snapshot"])
    return a.select("as_of", F.col("key").alias("uid")).distinct()


def clean(joined: DataFrame, fraud: DataFrame, flags: DataFrame, run: Run,
          scope: str = "first_day") -> DataFrame:
    """Removes fraud days and agents from joined order rows.

    ``scope``: ``first_day`` removes each user's earliest qualifying fraud day,
    ``all_days`` every qualifying fraud day, ``user`` every order of a user with any
    qualifying fraud row. Agents lose all their orders. NULL users survive.
    """
    if scope == "user":
        days = fraud_days(fraud, run, first_day_only=False)
        out = exclude_fraud_days(joined, days, ["as_of", "uid"])
    elif scope in ("first_day", "all_days"):
        days = fraud_days(fraud, run, first_day_only=scope == "first_day")
        out = exclude_fraud_days(joined, days, ["as_of", "uid", "orderdate"])
    else:
        raise ValueError(f"unknown fraud scope {scope!r}")
    return exclude_flagged_users(out, agent_users(flags, run), ["as_of", "uid"])


def single_order_buyers(joined: DataFrame, attr: str) -> DataFrame:
    """Users with exactly one joined order row, with that row's order and bought attribute.

    One aggregate per (run, user): a count and the row itself (the only one when the
    count is 1), so no join back to the order rows is needed.
    """
    row = F.struct("orderdate", "pkg", F.col("productid").alias("bought_productid"),
                   F.col(attr).alias("bought"))
    per_user = (joined.where(F.col("uid").isNotNull())
                .groupBy("as_of", "uid")
                .agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("o")))
    return per_user.where(F.col("n") == 1).select("as_of", "uid", "o.*")


def lookback_counts(buyers: DataFrame, views: DataFrame, products: DataFrame, run: Run,
                    attr: str, exclude_bought: bool) -> DataFrame:
    """Buyers' view counts per viewed product and day, with the viewed attribute.

    Columns: as_of, uid, orderdate, pkg, bought, productid, d, viewed, n.

    The buyers are written to the shared folder first: one small table, computed once.
    Spark then joins the view window by the stored table's size, broadcasting the buyers
    where they are few and splitting a busy user's partition where they are not.
    """
    b = run.bounds
    v = (scan_date_range(views, b["view_start_min"], b["view_end_max"])
         .where(identified("uid") & F.col("productid").isNotNull())
         .select("uid", "productid", "d"))
    stored = materialize(buyers, new_location(buyers.sparkSession, "buyers"))
    counts = (join_lookback(v, stored, run.params.view_days, exclude_bought)
              .groupBy("as_of", "uid", "orderdate", "pkg", "bought", "productid", "d").agg(F.count(F.lit(1)).alias("n")))
    p = run.segment(products).select(F.col("productid").alias("p_productid"), "effday",
                                     F.col(attr).alias("viewed"))
    return counts.join(p, (counts["productid"] == p["p_productid"]) & (counts["d"] == p["effday"])).drop(
        "p_productid", "effday")


def buyer_view_counts(spark: SparkSession, tables: Tables, dates: Iterable,
                      params: AnalysisParams = AnalysisParams(),
                      clean_scope: str | None = None, run: Run | None = None) -> DataFrame:
    """The buyers' counted views, per viewed product and day, for every run date."""
    run = run or Run(spark, dates, params)
    joined = segment_orders(tables.order_detail, tables.product_daily, run)
    if clean_scope is not None:
        joined = clean(joined, tables.fraud_orders, tables.agent_flags, run, clean_scope)
    buyers = single_order_buyers(joined, params.attr)
    return lookback_counts(buyers, tables.product_views, tables.product_daily, run,
                           params.attr, params.exclude_bought)


def view_order_lag_histogram(counts: DataFrame) -> DataFrame:
    """Views and distinct users per lag (order day minus view day) over counted buyer views."""
    lag = days_between(F.col("orderdate"), F.col("d")).cast("int").alias("lag")
    return counts.groupBy(lag).agg(F.sum("n").alias("views"), F.count_distinct("uid").alias("users"))


def view_distribution(spark: SparkSession, tables: Tables, dates: Iterable,
                      params: AnalysisParams = AnalysisParams(), clean_scope: str | None = None,
                      with_run: bool = False, run: Run | None = None) -> DataFrame:
    """Pre-order views per single-order buyer and viewed attribute value.

    Columns: [as_of,] uid, orderdate, pkg, bought, viewed, views. One row per
    (run, user, viewed value) with views > 0; repeated views count.
    """
    counts = buyer_view_counts(spark, tables, dates, params, clean_scope, run)
    dist = counts.groupBy("as_of", "uid", "orderdate", "pkg", "bought", "viewed").agg(
        F.sum("n").alias("views"))
    return dist if with_run else dist.drop("as_of")


def attribute_values(params: AnalysisParams) -> tuple[str, ...]:
    """The listed values of the compared attribute, in report order."""
    listed = {"productpattern": params.patterns, "productcategory": params.categories,
              "productlevel": LEVEL_CODES}
    return listed[params.attr]


def preference_profile(distribution: DataFrame, values: Iterable[str], threshold: float = 0.2) -> DataFrame:
    """Per buyer: views of each listed value, their total, a share flag and a top flag.

    ``share_flag`` is 1 when the bought value's views / total >= ``threshold``;
    ``top_flag`` is 1 when the bought value has views and they equal the user's
    largest views (a tie counts). The flags are independent. Users without views
    of any listed value are dropped. Keeps ``as_of`` when the input has it.
    """
    values = list(values)
    keys = [c for c in ("as_of", "uid", "orderdate", "pkg", "bought") if c in distribution.columns]
    cols = [F.sum(F.when(F.col("viewed") == F.lit(v), F.col("views")).otherwise(F.lit(0))).alias(f"views_{i}")
            for i, v in enumerate(values, start=1)]
    own = F.sum(F.when(F.col("viewed") == F.col("bought"), F.col("views")))
    listed = F.when(F.col("viewed").isin(values), F.col("views"))
    prof = distribution.groupBy(*keys).agg(*cols, F.coalesce(own, F.lit(0)).alias("own"),
                                           F.max(listed).alias("top"))
    total = sum((F.col(f"views_{i}") for i in range(2, len(values) + 1)), F.col("views_1"))
    prof = prof.withColumn("total_views", total).where(F.col("total_views") > 0)
    share = F.when(F.try_divide(F.col("own").cast("double"), F.col("total_views")) >= F.lit(threshold), 1)
    top = F.when((F.col("own") > 0) & (F.col("own") == F.col("top")), 1)
    return prof.select(*keys, *[f"views_{i}" for i in range(1, len(values) + 1)], "total_views",
                       share.otherwise(0).cast("int").alias("share_flag"),
                       top.otherwise(0).cast("int").alias("top_flag"))


def view_totals(views: DataFrame, run: Run) -> DataFrame:
    """Per run: views in its view window before and after dropping unknown users.

    Views are first counted per day (a tiny table), then summed over each run's days.
    """
    b = run.bounds
    daily = (scan_date_range(views, b["view_start_min"], b["view_end_max"])
             .groupBy("d")
             .agg(F.count(F.lit(1)).alias("total"), F.count_if(identified("uid")).alias("ident")))
    days = run.table.select("as_of", F.explode(F.sequence("view_start", "view_end")).alias("d"))
    return (days.join(daily, "d").groupBy("as_of")
            .agg(F.sum("total").alias("views_total"), F.sum("ident").alias("views_identified")))


def summarize(profile: DataFrame, totals: DataFrame, run: Run) -> DataFrame:
    """One row per run date: windows, parameters, view totals and the five metrics."""
    p = run.params
    metrics = profile.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("share_flag").cast("bigint").alias("share_orders"),
        F.sum("top_flag").cast("bigint").alias("top_orders"))
    out = run.table.join(totals, "as_of", "left").join(metrics, "as_of", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("total_orders"), zero)
    share = F.coalesce(F.col("share_orders"), zero)
    top = F.coalesce(F.col("top_orders"), zero)
    return out.select(
        "as_of", "order_start", "order_end", "view_start", "view_end",
        F.lit(p.view_days).cast("int").alias("view_days"),
        F.lit(p.threshold).cast("double").alias("threshold"),
        F.coalesce(F.col("views_total"), zero).alias("views_total"),
        F.coalesce(F.col("views_identified"), zero).alias("views_identified"),
        share.alias("share_orders"), total.alias("total_orders"),
        F.try_divide(share.cast("double"), total).alias("share_ratio"),
        top.alias("top_orders"),
        F.try_divide(top.cast("double"), total).alias("top_ratio"),
    )


def preference_summary(spark: SparkSession, tables: Tables, dates: Iterable,
                       params: AnalysisParams = AnalysisParams(),
                       clean_scope: str | None = None) -> DataFrame:
    """The flagship report for every run date, each computed independently."""
    run = Run(spark, dates, params)
    dist = view_distribution(spark, tables, run.dates, params, clean_scope, with_run=True, run=run)
    prof = preference_profile(dist, attribute_values(params), params.threshold)
    return summarize(prof, view_totals(tables.product_views, run), run)


def top_tie_counts(distribution: DataFrame) -> DataFrame:
    """Per buyer: whether the bought value is a top value, the number of top values
    and the number of distinct viewed values (NULL is a value that never matches)."""
    keys = [c for c in ("as_of", "uid", "bought") if c in distribution.columns]
    part = [c for c in ("as_of", "uid") if c in distribution.columns]
    with_n = distribution.withColumn("n_values", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    top = top_with_ties(with_n, part, "views")
    return top.groupBy(*keys).agg(
        F.max("n_top").alias("n_top"), F.max("n_values").alias("n_values"),
        F.max(F.when(F.col("viewed") == F.col("bought"), 1).otherwise(0)).alias("matched"))


def top_tie_ratio(distribution: DataFrame) -> DataFrame:
    """How often a matching top value is tied with another, by user and by row."""
    per_user = top_tie_counts(distribution)
    matched = F.col("matched") == 1
    tied = matched & (F.col("n_top") >= 2)
    s = per_user.agg(
        F.count_if(tied).alias("tied_users"),
        F.count_if(matched).alias("matched_users"),
        F.coalesce(F.sum(F.when(tied, F.col("n_values"))), F.lit(0)).cast("bigint").alias("tied_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("n_values"))), F.lit(0)).cast("bigint").alias("matched_rows"))
    return s.select(
        "tied_users", "matched_users",
        F.try_divide(F.col("tied_users").cast("double"), F.col("matched_users")).alias("user_ratio"),
        "tied_rows", "matched_rows",
        F.try_divide(F.col("tied_rows").cast("double"), F.col("matched_rows")).alias("row_ratio"))


SUMMARY_COLUMNS = ["as_of", "order_start", "order_end", "view_start", "view_end", "view_days", "threshold",
                   "views_total", "views_identified", "share_orders", "total_orders", "share_ratio",
                   "top_orders", "top_ratio"]
REPORT_SCHEMA = ("order_start DATE, order_end DATE, view_start DATE, view_end DATE, view_days INT, "
                 "threshold DOUBLE, views_total BIGINT, views_identified BIGINT, share_orders BIGINT, "
                 "total_orders BIGINT, share_ratio DOUBLE, top_orders BIGINT, top_ratio DOUBLE, attr STRING, "
                 "order_days INT, as_of DATE")


def store_report(summary: DataFrame, path: str, params: AnalysisParams) -> None:
    """Stores report rows with their windows and parameters, one partition per run date.

    Rerunning a date overwrites only that date's partition.
    """
    out = summary.withColumn("attr", F.lit(params.attr)).withColumn(
        "order_days", F.lit(params.order_days).cast("int"))
    write_partitions(out, path, ["as_of"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS, "attr", "order_days")


def preference_by_status(spark: SparkSession, tables: Tables, as_of, params: AnalysisParams) -> DataFrame:
    """The preference metrics for each order status of ``params``: do orders that differ from
    what the buyer browsed fall through more often?

    A buyer has one order over all statuses together, so each profile has one status.
    """
    run = Run(spark, [as_of], params)
    orders = segment_orders(tables.order_detail, tables.product_daily, run).select("as_of", "uid", "orderstatus")
    dist = view_distribution(spark, tables, run.dates, params, with_run=True, run=run)
    profile = preference_profile(dist, attribute_values(params), params.threshold).join(orders, ["as_of", "uid"])
    out = profile.groupBy("orderstatus").agg(F.count("*").alias("total_orders"), F.sum("share_flag").alias("share_orders"),
                                             F.sum("top_flag").alias("top_orders"))
    ratio = lambda part: F.col(part) / F.col("total_orders")
    return out.select("orderstatus", "total_orders", "share_orders", ratio("share_orders").alias("share_ratio"),
                      "top_orders", ratio("top_orders").alias("top_ratio"))


def browsed_bought_lift(distribution: DataFrame) -> DataFrame:
    """Per most-browsed value and bought value: how much likelier such users are to buy it than all users.

    A user with tied favourites appears under each of them, and once in the base share.
    """
    buyers = distribution.groupBy("bought").agg(F.count_distinct("uid").alias("buyers"))
    base = buyers.select("bought", (F.col("buyers") / F.sum("buyers").over(Window.partitionBy())).alias("base_share"))
    pairs = (top_with_ties(distribution, ["uid"], "views").groupBy(F.col("viewed").alias("browsed"), "bought")
             .agg(F.count("*").alias("users")))
    shares = (pairs.withColumn("browsed_users", F.sum("users").over(Window.partitionBy("browsed")))
              .withColumn("share", F.col("users") / F.col("browsed_users")))
    return (shares.join(base, "bought").withColumn("lift", F.col("share") / F.col("base_share"))
            .select("browsed", "bought", "users", "browsed_users", "share", "base_share", "lift"))


def conversion_by_lag(tables: Tables, as_of, params: AnalysisParams) -> DataFrame:
    """Of the (user, product) pairs viewed, the share then ordered, by days from first view to the order window.

    A first view inside the window has lag 0. An order counts when it is placed in the window, on
    or after the first view.
    """
    b = window_bounds(as_of, params.order_days, params.view_days)
    start, end = F.lit(b["order_start"]), F.lit(b["order_end"])
    viewed = (tables.product_views.where((F.col("d") <= end) & identified("uid") & F.col("productid").isNotNull())
              .select("uid", "productid", F.col("d").alias("effday")).distinct())
    segment = segment_products(tables.product_daily, segment_type=params.segment_type, categories=params.categories,
                               patterns=params.patterns).select("productid", "effday").distinct()
    pairs = viewed.join(segment, ["productid", "effday"]).groupBy("uid", "productid").agg(F.min("effday").alias("first_view"))
    bought = (tables.order_detail.where((F.col("d") == F.lit(b["snapshot"])) & F.col("orderstatus").isin(*params.statuses)
                                        & F.col("orderdate").between(start, end))
              .groupBy("uid", "pkg").agg(F.max("orderdate").alias("ordered")))
    out = (pairs.withColumn("pkg", F.col("productid").cast("string")).join(bought, ["uid", "pkg"], "left")
           .groupBy(F.greatest(F.lit(0), F.datediff(start, "first_view")).alias("lag"))
           .agg(F.count("*").alias("pairs"), F.count_if(F.col("ordered") >= F.col("first_view")).alias("converted")))
    return out.withColumn("share", F.col("converted") / F.col("pairs"))


def fraud_user_views(tables: Tables, run: Run) -> DataFrame:
    """Per click-farming user: identified views per day on fraud days and on the other days of the order window."""
    b = run.bounds
    days = (b["order_end_max"] - b["order_start_min"]).days + 1
    fraud = fraud_days(tables.fraud_orders, run, first_day_only=False).where(identified("uid")).select("uid", "orderdate")
    users = fraud.groupBy("uid").agg(F.count("*").alias("fraud_days"))
    views = (scan_date_range(tables.product_views, b["order_start_min"], b["order_end_max"]).where(identified("uid"))
             .groupBy("uid", "d").agg(F.count("*").alias("n")))
    marked = views.join(fraud.toDF("uid", "d").withColumn("fraud", F.lit(True)), ["uid", "d"], "left")
    seen = marked.groupBy("uid").agg(F.sum(F.when(F.col("fraud"), F.col("n"))).alias("on"),
                                     F.sum(F.when(F.col("fraud").isNull(), F.col("n"))).alias("off"))
    return (users.join(seen, "uid", "left").fillna(0, ["on", "off"])
            .withColumn("other_days", F.lit(days) - F.col("fraud_days"))
            .select("uid", "fraud_days", "other_days", F.col("on").alias("fraud_day_views"), F.col("off").alias("other_day_views"),
                    (F.col("on") / F.col("fraud_days")).alias("fraud_daily_views"),
                    F.try_divide("off", "other_days").alias("other_daily_views")))
