"""A live list of abandoned order forms, kept from the stream of page visits.

Payments may arrive before the order forms they belong to, and late rows count like others.
The running state of a session and product therefore never expires; it is one small row, and
only order forms and payments make one. Keep it in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.stream_table import StreamTable
from ..sources.tables import SCHEMAS, identified

FORMS_SCHEMA = "sessionid BIGINT, productid BIGINT, uid STRING, last_order TIMESTAMP_NTZ, paid BOOLEAN"


def order_forms(visits: DataFrame) -> DataFrame:
    """Per session and product: the latest order form, the user who opened one, and whether it was paid."""
    order = F.col("pagetype") == "order"
    pages = visits.where(F.col("productid").isNotNull() & F.col("pagetype").isin("order", "pay"))
    return pages.groupBy("sessionid", "productid").agg(
        F.max(F.when(order & identified(), F.col("uid"))).alias("uid"),
        F.max(F.when(order, F.col("vtime"))).alias("last_order"),
        F.max(F.col("pagetype") == "pay").alias("paid"))


def _forms_table(spark: SparkSession, path: str, merge_every: int = 50) -> StreamTable:
    return StreamTable(spark, path, FORMS_SCHEMA, ["sessionid", "productid"], merge_every)


def start_abandoned_bookings(spark: SparkSession, landing: str, table: str, checkpoint: str, every: str = "5 seconds",
                             max_files_per_trigger: int | None = None, merge_every: int = 50) -> StreamingQuery:
    """Keeps the order forms of the visits landing in a folder; ``abandoned_bookings`` lists the unpaid ones.

    A batch writes the forms that it changed, so a payment takes its form off the list.
    Started again with the same checkpoint, the job goes on after the last finished batch.
    """
    reader = spark.readStream.schema(SCHEMAS["page_visits"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (order_forms(reader.parquet(landing)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(processingTime=every)
            .foreachBatch(_forms_table(spark, table, merge_every).write).start())


def abandoned_bookings(spark: SparkSession, table: str) -> DataFrame:
    """Order forms of known visitors without a payment so far."""
    forms = _forms_table(spark, table).read()
    unpaid = forms.where(~F.col("paid") & F.col("uid").isNotNull() & F.col("last_order").isNotNull())
    return unpaid.select("sessionid", "productid", "uid", "last_order")
