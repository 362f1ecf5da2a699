"""Date windows of an analysis run and date arithmetic on columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import day


def analysis_windows(as_of: Column, order_days: int, view_days: int) -> list[Column]:
    """The date bounds of a run with date T, N order days and V view days.

    snapshot = T-1 (the order snapshot read), orders T-1-N..T-2,
    views T-N-V..T-2, product partitions T-N-V+1..T-1 (partition d describes d-1).
    """
    return [
        F.date_sub(as_of, 1).alias("snapshot"),
        F.date_sub(as_of, 1 + order_days).alias("order_start"),
        F.date_sub(as_of, 2).alias("order_end"),
        F.date_sub(as_of, order_days + view_days).alias("view_start"),
        F.date_sub(as_of, 2).alias("view_end"),
        F.date_sub(as_of, order_days + view_days - 1).alias("product_start"),
        F.date_sub(as_of, 1).alias("product_end"),
    ]


def window_bounds(as_of: dt.date, order_days: int, view_days: int) -> dict[str, dt.date]:
    """The same bounds as plain dates, for partition pruning of the scans."""
    t = day(as_of)
    d = dt.timedelta
    return {
        "snapshot": t - d(1),
        "order_start": t - d(1 + order_days),
        "order_end": t - d(2),
        "view_start": t - d(order_days + view_days),
        "view_end": t - d(2),
        "product_start": t - d(order_days + view_days - 1),
        "product_end": t - d(1),
    }


def run_table(spark: SparkSession, dates: Iterable, order_days: int, view_days: int) -> DataFrame:
    """One row per run date with its window bounds."""
    runs = sorted({day(x) for x in dates})
    if not runs:
        raise ValueError("a run date is needed")
    df = spark.createDataFrame([(x,) for x in runs], "as_of DATE")
    return df.select("as_of", *analysis_windows(F.col("as_of"), order_days, view_days))


def span(dates: Iterable, order_days: int, view_days: int) -> dict[str, dt.date]:
    """The union of the windows of several run dates, for pruning the scans."""
    bounds = [window_bounds(x, order_days, view_days) for x in dates]
    out = {}
    for key in bounds[0]:
        vals = [b[key] for b in bounds]
        out[key + "_min"] = min(vals)
        out[key + "_max"] = max(vals)
    return out


def shift_day(c: Column, days: int = -1) -> Column:
    """A day string or date moved by ``days``, as a ``yyyy-MM-dd`` string; bad days give NULL."""
    as_date = c if isinstance(c, Column) else F.col(c)
    parsed = F.try_to_date(as_date.cast("string"), "yyyy-MM-dd")
    return F.date_format(F.date_add(parsed, days), "yyyy-MM-dd")


def days_between(end: Column, start: Column) -> Column:
    """Signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(end, start)


def elapsed_units(start: Column, end: Column) -> dict[str, Column]:
    """Whole milliseconds, seconds, minutes, hours and 86,400-second days from start to end.

    Times carry no zone, so no daylight-saving shift applies; each unit is truncated
    toward zero.
    """
    ms = F.timestamp_diff("MILLISECOND", start, end)
    return {
        "elapsed_ms": ms,
        "elapsed_s": _div(ms, 1000),
        "elapsed_min": _div(ms, 60_000),
        "elapsed_h": _div(ms, 3_600_000),
        "elapsed_days": _div(ms, 86_400_000),
    }


def _div(c: Column, n: int) -> Column:
    # Integral division truncating toward zero, like the JVM's long division: the
    # remainder has the sign of c, so c - c % n is an exact multiple of n.
    return ((c - c % F.lit(n)) / F.lit(n)).cast("bigint")
