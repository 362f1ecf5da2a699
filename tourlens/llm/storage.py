"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlens.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    What follows doesn't repeat the work behind ``df``, and the loss of an executor
    costs nothing, because no executor holds the only copy.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for every row in column ``name``, the same whenever it is read.

    Rows read from Parquet files are numbered by file and place, without writing them again.
    Any other ``df`` is stored first.
    """
    try:
        place = df.metadataColumn("_metadata")
        df.select(place["row_index"])
    except AnalysisException:
        df = stored(df, "rows")
        place = df.metadataColumn("_metadata")
    path = f"{name}_path"
    order = F.row_number().over(Window.orderBy(path)).cast("long")
    files = stored(df.select(place["file_path"].alias(path)).distinct().withColumn(f"{name}_file", order), "files")
    # The driver lists these files anyway, so their names are few enough for every executor.
    rows = df.select("*", place["file_path"].alias(path), place["row_index"].alias(name)).join(F.broadcast(files), path)
    return rows.withColumn(name, F.col(f"{name}_file") * (1 << 36) + F.col(name)).drop(path, f"{name}_file")
