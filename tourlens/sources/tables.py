"""The raw tables, their fixed schemas, and scans of daily partitions.

Every table is read with its declared schema, so no job pays for schema inference
and a file with drifted types fails at the scan instead of deep inside a plan.
Scans filter the raw partition column ``d`` with literal bounds, which Spark turns
into partition pruning and Parquet row-group skipping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "product_daily": (
        "productid BIGINT, productname STRING, producttype STRING, productcategory STRING, "
        "productpattern STRING, productlevel STRING, d DATE"
    ),
    "order_detail": (
        "orderid BIGINT, pkg STRING, serverfrom STRING, uid STRING, orderdate DATE, "
        "orderstatus STRING, d DATE"
    ),
    "product_views": "uid STRING, productid BIGINT, d DATE, vtime TIMESTAMP_NTZ",
    "fraud_orders": (
        "orderid BIGINT, productid BIGINT, uid STRING, orderdate DATE, "
        "productcategoryname STRING, productpatternname STRING, d DATE"
    ),
    "agent_flags": "key STRING, value STRING, d DATE",
    "user_tags": "key STRING, value STRING, d DATE",
    "user_profile": "key STRING, grade STRING, age_band STRING, city STRING, d DATE",
    "tag_dictionary": "tag STRING, tagname STRING, tagtype STRING",
    "booking_samples": "key STRING, d DATE, label INT",
    "product_feed": "productid BIGINT, d DATE, xml STRING",
    "page_visits": (
        "sessionid BIGINT, uid STRING, pagetype STRING, productid BIGINT, referrer STRING, d DATE, "
        "vtime TIMESTAMP_NTZ"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as Parquet below ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The raw tables of one warehouse folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def scan_date_range(df: DataFrame, start, end, cols: Iterable[str] | None = None,
                    day_col: str = "d") -> DataFrame:
    """Rows of the daily partitions ``start``..``end``, both ends inclusive."""
    out = df.where(F.col(day_col).between(F.lit(day(start)), F.lit(day(end))))
    return out.select(*cols) if cols else out


def scan_snapshot(df: DataFrame, snapshot, cols: Iterable[str] | None = None,
                  day_col: str = "d") -> DataFrame:
    """One full snapshot partition."""
    out = df.where(F.col(day_col) == F.lit(day(snapshot)))
    return out.select(*cols) if cols else out


def identified(uid: str | Column = "uid") -> Column:
    """A known user: neither NULL nor the empty string (spaces and case are kept)."""
    c = F.col(uid) if isinstance(uid, str) else uid
    return c.isNotNull() & (c != F.lit(""))
