"""Streaming jobs over raw view files landing in a folder.

Every job reads the landing folder as a file stream with the fixed view schema
and keeps its progress in a checkpoint folder, so a stopped job restarted on the
same checkpoint neither loses nor repeats rows: the file source picks up only
files it has not committed yet. Output goes either to the file sink, which logs
every committed file for its readers, or through ``foreachBatch`` into a
``batch_id`` partition per micro-batch, which a replayed batch overwrites.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import join_views_to_snapshot
from ..operators.segment import segment_products
from ..sources.stream_table import StreamTable
from ..sources.tables import SCHEMAS, identified

VIEW_SCHEMA = SCHEMAS["product_views"]
ENRICHED_SCHEMA = ("uid STRING, productid BIGINT, d DATE, vtime TIMESTAMP_NTZ, productpattern STRING, "
                   "productlevel STRING")
LANDED_SCHEMA = VIEW_SCHEMA + ", late INT"
COUNTS_SCHEMA = "d DATE, productid BIGINT, views BIGINT, identified BIGINT"


def read_view_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as an unbounded table of views (Parquet files, fixed schema)."""
    reader = spark.readStream.schema(VIEW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def stream_transform(source: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str, path: str,
                     checkpoint: str, every: str = "5 seconds", output_mode: str = "append",
                     partition_by: list[str] | None = None) -> StreamingQuery:
    """Applies a transform to a stream on a fixed processing-time trigger and writes it out."""
    w = (source.transform(transform).writeStream.format(sink).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(processingTime=every))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def enrich(views: DataFrame, products: DataFrame) -> DataFrame:
    """Identified views with the segment product rows of the view day.

    A stream-static inner join: a view without such a row is dropped, a view that
    matches two product rows appears twice. The catalogue side is a static table;
    the join is planned per micro-batch like any batch join.
    """
    p = segment_products(products).select("productid", "effday", "productpattern", "productlevel")
    j = join_views_to_snapshot(views.where(identified("uid")), p)
    return j.select("uid", "productid", "d", "vtime", "productpattern", "productlevel")


def start_enrich(spark: SparkSession, landing: str, products: DataFrame, output: str, checkpoint: str,
                 every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously appends enriched views to the Parquet folder ``output``.

    Each micro-batch reads only the catalogue partitions of the days it holds
    (view day + 1), so the static side does not grow with the catalogue's history.
    A batch is written under its own ``batch_id`` partition, overwritten if the
    batch is replayed after a failure, so no row is lost or repeated.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lo, hi = batch.agg(F.min("d"), F.max("d")).first()
            if lo is None:
                return
            one = dt.timedelta(days=1)
            days = products.where(F.col("d").between(F.lit(lo + one), F.lit(hi + one)))
            out = enrich(batch, days).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(output))
        finally:
            batch.unpersist()

    views = read_view_stream(spark, landing, max_files_per_trigger)
    return (views.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every)
            .foreachBatch(write).start())


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """All enriched rows written so far."""
    return spark.read.schema(ENRICHED_SCHEMA + ", batch_id BIGINT").parquet(output).drop("batch_id")


def flag_late(views: DataFrame) -> DataFrame:
    """``late`` = 1 when the view's time falls on a day before its log day ``d``, else 0."""
    return views.withColumn("late", F.coalesce((F.to_date("vtime") < F.col("d")).cast("int"), F.lit(0)))


def start_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, every: str = "5 seconds",
                 max_files_per_trigger: int | None = None, files_per_day: int = 8) -> StreamingQuery:
    """Lands raw views in a views table partitioned by ``d``, late rows flagged and kept.

    A micro-batch writes at most ``files_per_day`` files for each day it holds, and a
    busy day is spread over as many tasks.
    """
    def by_day(views: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("uid", "productid", "vtime"), F.lit(files_per_day))
        return flag_late(views).repartition("d", part)

    views = read_view_stream(spark, landing, max_files_per_trigger)
    return stream_transform(views, by_day, "parquet", table, checkpoint, every, partition_by=["d"])


def running_counts(views: DataFrame) -> DataFrame:
    """Running views and identified views per (log day, product). Rows are counted under
    their log day whatever their view time, so no watermark drops late rows."""
    return views.where(F.col("productid").isNotNull()).groupBy("d", "productid").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(identified("uid")).alias("identified"))


def _counts_table(spark: SparkSession, path: str) -> StreamTable:
    return StreamTable(spark, path, COUNTS_SCHEMA, ["d", "productid"])


def start_daily_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintains running counts; each micro-batch writes the keys it changed with their new totals."""
    views = read_view_stream(spark, landing, max_files_per_trigger)
    return (running_counts(views).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(processingTime=every)
            .foreachBatch(_counts_table(spark, table).write).start())


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current running counts."""
    return _counts_table(spark, table).read()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a file sink committed (read through its metadata log)."""
    return spark.read.schema(schema).parquet(path)


def run_until_idle(query: StreamingQuery) -> None:
    """Processes everything available now, then stops the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
