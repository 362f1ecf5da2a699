"""A keyed table kept current by merging batches in, with a log of applied batches.

Each merge writes a complete new version of the table to its own folder and then
appends one record (batch tag, version folder) to the table's log; readers use the
newest logged version. A batch whose tag is already logged is skipped, so
applying a batch twice changes nothing and a stopped run resumes at the first
batch that has no log record. A version folder without a log record (a merge that
stopped before committing) is never read. Writing a version reads only the
previous version's files, which also cuts the lineage between merges. A table
has one writer at a time (the scheduled job that owns it).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "seq BIGINT, tag STRING, version STRING"


class CurrentTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._log: list | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_log"

    def log(self) -> list:
        """Applied batches in order: rows of (seq, tag, version).

        Read once from storage, then kept up to date by this object's own merges.
        """
        if self._log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self._log_path).collect()
            except AnalysisException:
                rows = []
            self._log = sorted(rows, key=lambda r: r.seq)
        return list(self._log)

    def applied(self) -> list[str]:
        return [r.tag for r in self.log()]

    def read(self) -> DataFrame:
        """The newest committed version, or an empty table before the first merge."""
        log = self.log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{log[-1].version}")

    def merge(self, tag: str, batch: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Applies ``batch`` unless ``tag`` was applied before; returns whether it ran.

        ``combine(current, batch)`` returns the complete next version.
        """
        log = self.log()
        if tag in {r.tag for r in log}:
            return False
        seq = (log[-1].seq + 1) if log else 1
        version = f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
        combine(self.read(), batch).write.mode("errorifexists").parquet(f"{self.path}/{version}")
        record = self.spark.createDataFrame([(seq, tag, version)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log_path)
        self._log = log + record.collect()
        return True


def keep_newest(key: str, order: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A combine function keeping, per ``key``, the row greatest by ``order``.

    Taking a maximum is commutative, so merging batches in any order gives the
    same table and an older row never replaces a newer one.
    """
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        cols = [c for c in current.columns if c != key]
        both = current.unionByName(batch.select(*current.columns))
        best = F.max_by(F.struct(*cols), F.struct(*order))
        return both.groupBy(key).agg(best.alias("r")).select(key, "r.*")
    return combine
