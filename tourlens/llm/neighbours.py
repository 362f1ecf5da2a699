"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree hashes each vector to a long string of bits, the sides of random planes, and is
no more than the sorted array of these strings. A search starts at the entries with the
longest common prefix and shortens the prefix in all trees at once until enough
entries share it. Those that do in most trees are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlens.llm.vectors import matrix, parts_needed, usable

TREES = 128
BITS = 32
# Rows in one forest, and queries that search it in one task.
SHARD, QUERIES = 20_000, 5_000
# The search ascends until the trees together offer this many times the forest's rows, and
# compares this share of them. Both suit vectors without any structure; clustered ones need less.
OFFERED, COMPARED = 4.0, 0.12
# Rows that are compared at least, which are all of a small forest.
LEAST = 1_000


class HashForest:
    """Sorted bit strings of the rows of ``vectors`` in ``TREES`` trees."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        rng = np.random.default_rng(seed)
        self.planes = [rng.standard_normal((vectors.shape[1], BITS)) for _ in range(TREES)]
        keys = [self._strings(vectors, p) for p in self.planes]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.keys = [k[o] for k, o in zip(keys, self.order)]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, own: np.ndarray):
        """For each query in turn, the rows to compare with it, besides its ``own`` number of rows."""
        strings = [self._strings(queries, p) for p in self.planes]
        low, high = (np.zeros((TREES, len(queries)), np.int64) for _ in range(2))
        rising = np.arange(len(queries))
        for free in range(BITS + 1):  # bits at the end that need not agree
            for t in range(TREES):
                prefix = strings[t][rising] >> free << free
                low[t, rising] = np.searchsorted(self.keys[t], prefix)
                high[t, rising] = np.searchsorted(self.keys[t], prefix + (1 << free))
            offered = (high - low)[:, rising].sum(0) - TREES * own[rising]
            rising = rising[offered < OFFERED * len(self.vectors)]
            if not len(rising):
                break
        for q in range(len(queries)):
            trees = np.bincount(np.concatenate([o[a:b] for o, a, b in zip(self.order, low[:, q], high[:, q])]),
                                minlength=len(self.vectors))
            least = len(trees) - max(int(COMPARED * len(trees)), min(len(trees), LEAST))
            yield np.flatnonzero(trees >= np.partition(trees, least)[least])


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            rows = rows.sort_by("vec_id")
            ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            vectors, wanted, every = matrix(rows["vector"]), matrix(queries["vector"]), np.arange(len(ids))
            own = np.searchsorted(ids, query_ids, "right") - np.searchsorted(ids, query_ids)
            for query_id, query, near in zip(query_ids, wanted, HashForest(vectors).candidates(wanted, own)):
                near = near[ids[near] != query_id]
                if len(near) < k:
                    near = every[ids != query_id]
                score = np.sqrt(((vectors[near] - query) ** 2).sum(1))
                best = np.argsort(score, kind="stable")[:k]  # rows are in the order of their ids
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[near[best]].tolist()
                out["score"] += score[best].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id, rank`` (from 1), ``vec_id`` and
    ``score``, the Euclidean distance in double precision; ties go to the lesser vec_id. A row
    with the query's own id is no neighbour. Queries with fewer candidates get them all.

    Null, zero and non-finite vectors take no part, and vectors of different lengths never
    meet. Every row of a repeated vec_id is a candidate, and queries that repeat an id share one
    list. Rows are dealt to forests of bounded size, and every query searches each of them.
    """
    rows, asked = (df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                   .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                   .withColumn("length", F.size("vector")) for df in (vectors, queries))
    shards, blocks = parts_needed(rows, SHARD), parts_needed(asked, QUERIES)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["length", "shard", "block"]
    found = (rows.withColumn("shard", dealt(shards)).withColumn("block", every(blocks)).groupBy(*cell)
             .cogroup(asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards)).groupBy(*cell))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    place = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
