"""Backtest of a booking forecast: who books a group tour in the two weeks after a sample day.

Samples of several past days are built from the view log and the order history. Everything a
sample knows of a user is dated on its day or earlier; the label is what the user did next.
A model trained on the earlier days scores the latest one, as it would in use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPLETED
from ..functions.dates import days_between
from ..operators.aggregates import dealt_by
from ..operators.joins import join_orders_to_snapshot
from ..operators.segment import segment_products
from ..sources.tables import identified, scan_date_range, scan_snapshot

WINDOWS = (1, 3, 7, 14, 30)
ACTIVE_DAYS = 30
LABEL_DAYS = 14


def _sample_day(days: Sequence[dt.date], date: str, first: int, last: int) -> Column:
    """One row for each sample day from which ``date`` lies ``first`` to ``last`` days ahead."""
    every = F.array(*[F.lit(day) for day in days])
    return F.explode(F.filter(every, lambda day: days_between(F.col(date), day).between(first, last)))


def _recency(date: str, n: Column, prefix: str, windows: Sequence[int]) -> list[Column]:
    """Sums of ``n`` over the last days before ``day``, the number of days with a row, and the days since the latest.

    A user has one row for each ``date``.
    """
    age = days_between(F.col("day"), F.col(date))
    sums = [F.sum(F.when(age < w, n).otherwise(0)).alias(f"{prefix}_{w}") for w in windows]
    return [*sums, F.count(F.lit(1)).alias(f"{prefix}_days"), F.min(age).alias(f"{prefix}_age")]


def labelled_samples(views: DataFrame, orders: DataFrame, products: DataFrame, days: Sequence[dt.date], snapshot) -> DataFrame:
    """One row per sample day and user who viewed a product in its last 30 days.

    Columns: ``uid``, ``d``, ``label`` and the features. The label is 1 when the user placed an
    order 1 to 14 days later that ``snapshot`` shows as completed, on a product of the group-tour
    segment. The features leave out the order status, which may have changed since the day.
    """
    first, last = min(days), max(days)
    one = dt.timedelta(days=1)
    seen = scan_date_range(views, first - (ACTIVE_DAYS - 1) * one, last).where(identified())
    per_day = (dealt_by(seen.select("uid", "d", "productid"), ["uid", "d"]).groupBy("uid", "d")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("productid").alias("products")))
    viewed = (per_day.select("*", _sample_day(days, "d", 1 - ACTIVE_DAYS, 0).alias("day")).groupBy("uid", "day")
              .agg(*_recency("d", F.col("n"), "views", WINDOWS), F.sum("products").alias("products"), F.max("n").alias("busiest")))

    placed = scan_snapshot(orders, snapshot).where(identified())
    before = (placed.where(F.col("orderdate") <= F.lit(last)).groupBy("uid", "orderdate").agg(F.count(F.lit(1)).alias("n"))
              .select("*", _sample_day(days, "orderdate", -100_000, 0).alias("day")).groupBy("uid", "day")
              .agg(*_recency("orderdate", F.col("n"), "orders", (7, 14, 30, 100_000))))

    booked = placed.where((F.col("orderstatus") == COMPLETED)
                          & F.col("orderdate").between(F.lit(first + one), F.lit(last + LABEL_DAYS * one)))
    catalogue = segment_products(scan_date_range(products, first + 2 * one, last + (LABEL_DAYS + 1) * one))
    booked = join_orders_to_snapshot(booked, catalogue.select("productid", "effday"))
    labels = (booked.select("uid", _sample_day(days, "orderdate", 1, LABEL_DAYS).alias("day")).distinct()
              .withColumn("label", F.lit(1)))

    out = viewed.join(before, ["uid", "day"], "left").join(labels, ["uid", "day"], "left")
    features = [c for c in out.columns if c not in ("uid", "day", "label")]
    missing = {c: 365 if c.endswith("_age") else 0 for c in features}
    return out.fillna(missing | {"label": 0}).select("uid", F.col("day").alias("d"), "label", *features)


def _logs(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Counts and ages on a logarithmic scale, where a busy account doesn't outweigh all others."""
    return samples.select("uid", "d", F.col("label"), *[F.log1p(F.col(c).cast("double")).alias(c) for c in features])


def train_forecast(samples: DataFrame, model_path: str) -> None:
    """Fits a logistic regression on all of ``samples`` and saves it to ``model_path``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = [c for c in samples.columns if c not in ("uid", "d", "label")]
    steps = [VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=0.01, maxIter=50)]
    Pipeline(stages=steps).fit(_logs(samples, features)).write().save(model_path)


def score_forecast(samples: DataFrame, model_path: str) -> DataFrame:
    """``uid``, ``d``, ``label`` and the ``score`` (0 to 1) that the saved model gives each sample."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    features = [c for c in samples.columns if c not in ("uid", "d", "label")]
    scored = PipelineModel.load(model_path).transform(_logs(samples, features))
    return scored.select("uid", "d", "label", vector_to_array("probability")[1].alias("score"))
