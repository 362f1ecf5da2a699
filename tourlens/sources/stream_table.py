"""A keyed table that a stream keeps current.

Every micro-batch writes the keys it changed, with their complete new rows, under its own
number; a batch that runs again after a failure replaces what it wrote. Now and then the
batches since the last time are merged into a base table, so readers look at the base and a
few batches, however long the stream has run. The batch folders up to the newest merge are
not read again, and can be removed while no reader is at work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .current_table import CurrentTable


class StreamTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], merge_every: int = 50):
        self.spark = spark
        self.keys = keys
        self.merge_every = merge_every
        self.schema = f"{schema}, batch_id BIGINT"
        self.batches = f"{path.rstrip('/')}/batches"
        self.base = CurrentTable(spark, f"{path.rstrip('/')}/base", self.schema)

    def _merged(self) -> int:
        """The last batch in the base table."""
        return max((int(tag) for tag in self.base.applied()), default=-1)

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch_id").alias("r")).select(*self.keys, "r.*")

    def _later(self) -> DataFrame:
        """The rows of the batches that are not in the base table."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.batches)
        except AnalysisException:  # no batch has come yet
            rows = self.spark.createDataFrame([], self.schema)
        return rows.where(F.col("batch_id") > self._merged())

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the changed rows of a micro-batch; the function to give to ``foreachBatch``."""
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.batches))
        if batch_id - self._merged() >= self.merge_every:
            self.base.merge(str(batch_id), self._later(), lambda base, later: self._newest(base.unionByName(later)))

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._newest(self.base.read().unionByName(self._later())).drop("batch_id")
