"""Writing partitioned tables so that a rerun replaces only the partitions it writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every other partition of the table as it
    was, so rerunning one day rewrites that day alone. The ``rebalance`` hint
    clusters the rows by the partition columns, so each partition is written by
    few tasks instead of one small file per input task, and adaptive execution
    sizes those tasks: a partition value that holds a whole full snapshot is split
    over several tasks, small ones are coalesced.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def write_day(df: DataFrame, path: str, d: dt.date) -> None:
    """Writes ``df`` as the partition ``d`` of the table at ``path``, replacing it even when ``df`` is empty."""
    df.drop("d").hint("rebalance").write.mode("overwrite").parquet(f"{path}/d={d.isoformat()}")


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a table written by ``write_partitions`` with its declared schema."""
    return spark.read.schema(schema).parquet(path)
