"""Order snapshot maintenance: ingest, current state, status changes, late arrivals,
fraud attribution and per-user order-date lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPLETED, DATE_LIST_SEPARATOR, ORDER_STATUSES
from ..functions.text import product_number
from ..operators.joins import join_as_of, join_fallback_key
from ..operators.segment import effective_day
from ..sources.current_table import CurrentTable
from ..sources.tables import SCHEMAS, day, scan_snapshot
from ..sources.writers import read_partitioned, write_day

ORDER_COLUMNS = ["orderid", "pkg", "serverfrom", "uid", "orderdate", "orderstatus", "d"]
CURRENT_SCHEMA = ("orderid BIGINT, pkg STRING, serverfrom STRING, uid STRING, orderdate DATE, "
                  "orderstatus STRING, first_d DATE, last_d DATE")


def validate_order_snapshot(snapshot: DataFrame, statuses=ORDER_STATUSES) -> tuple[DataFrame, DataFrame]:
    """Valid distinct rows, and invalid rows with a reason.

    Valid: order id and order day present, order day not after the snapshot day,
    status exactly one of the known statuses (a trailing space or NULL is invalid).
    """
    reason = (F.when(F.col("orderid").isNull(), F.lit("missing orderid"))
              .when(F.col("orderdate").isNull(), F.lit("missing orderdate"))
              .when(F.col("orderdate") > F.col("d"), F.lit("orderdate after snapshot"))
              .when(~F.coalesce(F.col("orderstatus").isin(list(statuses)), F.lit(False)),
                    F.lit("unknown orderstatus")))
    rows = snapshot.select(*ORDER_COLUMNS).withColumn("reason", reason)
    valid = rows.where(F.col("reason").isNull()).drop("reason").distinct()
    return valid, rows.where(F.col("reason").isNotNull())


def ingest_order_snapshot(spark: SparkSession, orders: DataFrame, d, table: str,
                          quarantine: str) -> DataFrame:
    """Validates snapshot ``d``, writes valid rows to ``table`` and bad rows with their
    reason to ``quarantine`` (partitioned by d, replacing that day only), and returns
    the written partition."""
    valid, bad = validate_order_snapshot(scan_snapshot(orders, d))
    write_day(valid, table, day(d))
    write_day(bad, quarantine, day(d))
    return scan_snapshot(read_partitioned(spark, table, SCHEMAS["order_detail"]), d).select(*ORDER_COLUMNS)


def snapshot_rows(orders: DataFrame, d) -> DataFrame:
    """One row per order of snapshot ``d``: the least by (status, pkg, uid, channel, day), NULLs first."""
    row = F.struct("orderstatus", "pkg", "uid", "serverfrom", "orderdate")
    return (scan_snapshot(orders, d).groupBy("orderid").agg(F.min(row).alias("r"))
            .select("orderid", "r.*", F.lit(day(d)).alias("first_d"), F.lit(day(d)).alias("last_d")))


def upsert_snapshot(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Next current table: the batch's orders overwrite theirs, others keep their row.

    One full outer join on the order id. A batch older than an order's last
    snapshot does not overwrite it, and ``first_d`` keeps the earliest snapshot.
    """
    cols = ["pkg", "serverfrom", "uid", "orderdate", "orderstatus"]
    c, b = current.alias("c"), batch.alias("b")
    j = c.join(b, F.col("c.orderid") == F.col("b.orderid"), "full")
    take_b = F.col("b.orderid").isNotNull() & (F.col("c.orderid").isNull() | (F.col("b.last_d") >= F.col("c.last_d")))
    out = [F.coalesce(F.col("c.orderid"), F.col("b.orderid")).alias("orderid")]
    out += [F.when(take_b, F.col(f"b.{x}")).otherwise(F.col(f"c.{x}")).alias(x) for x in cols]
    out += [F.least(F.col("c.first_d"), F.col("b.first_d")).alias("first_d"),
            F.greatest(F.col("c.last_d"), F.col("b.last_d")).alias("last_d")]
    return j.select(*out)


def apply_order_snapshots(spark: SparkSession, orders: DataFrame, snapshots: Iterable,
                          table: CurrentTable) -> DataFrame:
    """Merges the snapshots into the current-orders table one at a time in day order.

    Already applied snapshots are skipped, so rerunning after a stop resumes at the
    first unapplied one and a snapshot applied twice changes nothing.
    """
    for d in sorted(day(x) for x in snapshots):
        table.merge(d.isoformat(), snapshot_rows(orders, d), upsert_snapshot)
    return table.read()


def status_changes(orders: DataFrame, snapshots: Iterable) -> DataFrame:
    """Orders whose status differs between consecutive snapshots (NULL compared as a value).

    Statuses are made distinct per (order, snapshot) first; each earlier snapshot is
    then keyed by the snapshot that follows it, so the pairs come from one equi-join.
    """
    snaps = sorted(day(x) for x in snapshots)
    nxt = dict(zip(snaps, snaps[1:]))
    statuses = (orders.where(F.col("d").isin(snaps)).select("orderid", "d", "orderstatus").distinct())
    mapping = F.create_map(*[x for k, v in nxt.items() for x in (F.lit(k), F.lit(v))])
    old = statuses.where(F.col("d").isin(list(nxt))).select(
        "orderid", F.element_at(mapping, F.col("d")).alias("d"), F.col("orderstatus").alias("old_status"))
    new = statuses.select("orderid", "d", F.col("orderstatus").alias("new_status"))
    pairs = old.join(new, ["orderid", "d"])
    return pairs.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "orderid", "d", "old_status", "new_status")


def late_arrivals(orders: DataFrame, first_snapshot, last_snapshot) -> DataFrame:
    """Orders first seen in a snapshot later than the first one that should have held them."""
    lo = day(first_snapshot)
    per = (orders.where(F.col("d").between(F.lit(lo), F.lit(day(last_snapshot))))
           .groupBy("orderid").agg(F.min("orderdate").alias("orderdate"), F.min("d").alias("first_d")))
    due = F.greatest(F.col("orderdate"), F.lit(lo))
    return (per.where(F.col("first_d") > due)
            .select("orderid", "orderdate", "first_d", F.datediff("first_d", due).cast("int").alias("delay_days")))


def fraud_attribution(fraud: DataFrame, orders: DataFrame, snapshot) -> DataFrame:
    """Fraud rows matched to orders by order id, or by user and order day when the
    fraud row has no order id; one row per matching pair."""
    f = scan_snapshot(fraud, snapshot).select(
        F.col("orderid").alias("fraud_orderid"), F.col("uid").alias("f_uid"),
        F.col("orderdate").alias("f_orderdate"))
    o = scan_snapshot(orders, snapshot).select("orderid", "uid", "orderdate", "orderstatus", "pkg")
    out = join_fallback_key(f, o, ("fraud_orderid", "orderid"),
                            [("f_uid", "uid"), ("f_orderdate", "orderdate")],
                            labels=("orderid", "uid_day"))
    return out.select("fraud_orderid", F.col("f_uid").alias("uid"), F.col("f_orderdate").alias("orderdate"),
                      "orderid", "orderstatus", "pkg", "matched_by")


def user_order_dates(orders: DataFrame, snapshot, sep: str = DATE_LIST_SEPARATOR) -> DataFrame:
    """Per user: order count and every order day in order, each followed by ``sep``.

    Rows of one day write the same text whatever their order id, so orders are
    first counted per (user, day): the list gathered per user has one entry per
    distinct order day, not per order.
    """
    per_day = (scan_snapshot(orders, snapshot).where(F.col("uid").isNotNull())
               .groupBy("uid", "orderdate").agg(F.count(F.lit(1)).alias("n")))
    per_user = per_day.groupBy("uid").agg(
        F.sum("n").alias("orders"), F.sort_array(F.collect_list(F.struct("orderdate", "n"))).alias("days"))
    text = F.transform("days", lambda x: F.repeat(
        F.concat(F.date_format(x["orderdate"], "yyyy-MM-dd"), F.lit(sep)), x["n"].cast("int")))
    return per_user.select("uid", "orders", F.array_join(text, "").alias("orderdates"))


def repaired_orders(orders: DataFrame, products: DataFrame, snapshot, start, end, status: str = COMPLETED) -> DataFrame:
    """Orders of ``status`` placed in ``start``..``end``, each with its product and newest listing.

    The product id is read from badly written text, and the attributes come from the
    product's last listing up to the order day, ``listing_age`` days before it. Where a day
    lists a product twice, the least attributes count. An order without a readable id or an
    earlier listing stays, with NULLs.

    Listings are looked up once per product and order day, so a best-seller's time line
    has no more rows than days.
    """
    columns = ["orderid", "uid", "orderdate", "pkg"]
    kept = (scan_snapshot(orders, snapshot)
            .where((F.col("orderstatus") == F.lit(status)) & F.col("orderdate").between(F.lit(day(start)), F.lit(day(end))))
            .select(*columns, product_number(F.col("pkg")).alias("productid")))
    attributes = F.struct("producttype", "productcategory", "productpattern", "productlevel")
    listed = (products.withColumn("effday", effective_day()).where(F.col("effday") <= F.lit(day(end)))
              .groupBy("productid", "effday").agg(F.min(attributes).alias("a"))
              .select("productid", "effday", F.struct("a", "effday").alias("listing")))
    wanted = kept.where("productid IS NOT NULL").select("productid", "orderdate").distinct()
    found = join_as_of(wanted, listed, "productid", "orderdate", "effday", "listing")
    return kept.join(found, ["productid", "orderdate"], "left").select(
        *columns, "productid", "listing.a.*", F.date_diff("orderdate", "listing.effday").alias("listing_age"))
