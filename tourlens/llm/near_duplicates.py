"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

Each permutation of the shingle hashes gives two signature values, the least and the
greatest, so a signature takes half as many permutations as values. Bands of the
signature bring similar documents together. Documents with equal sets are folded into
one representative first; a bucket then compares its members with its least one, and only
buckets whose members are still in different components are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.components import connected_components
from tourlens.llm.storage import stored
from tourlens.llm.words import mix, run_hashes, text_slices, words_of

PERMUTATIONS = 100
BANDS = 40
ROWS = 2 * PERMUTATIONS // BANDS
# At a similarity of 0.8 a pair misses all bands with probability (1 - 0.8**5)**40, about 1e-7.

# Documents of a cluster that are compared with as many others in one task, and shingles at a time.
BLOCK, COLUMNS = 512, 2048

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and len(texts) + 1 offsets into them.

    A text with fewer than ``words`` words has its whole word sequence as one shingle.
    """
    found = words_of(texts, lower=True)
    n = found.counts()
    count = np.where(n >= words, n - words + 1, n > 0)
    at = np.concatenate(([0], np.cumsum(count)))
    start = np.arange(at[-1]) + np.repeat(found.first[:-1] - at[:-1], count)
    hashes = run_hashes(found.hashes(), start, start + np.repeat(np.minimum(n, words), count))
    for i in np.flatnonzero(count > 1):
        hashes[at[i]:at[i + 1]].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at[:-1][count > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[at]


def min_max_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per set, 16 bits per value: the minima of all permutations, then the maxima."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2 * PERMUTATIONS, len(starts)), np.uint32)
    for k, seed in enumerate(_SEEDS):
        v = low ^ seed
        v *= np.uint32(0x85EBCA6B)
        v ^= v >> np.uint32(13)
        v *= np.uint32(0xC2B2AE35)
        np.minimum.reduceat(v, starts, out=out[k])
        np.maximum.reduceat(v, starts, out=out[PERMUTATIONS + k])
    # The extreme values themselves share their leading bits, so they are mixed before they are cut.
    return np.ascontiguousarray((mix(out.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16).T)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, at = shingle_sets(part["text"], words)
            n = np.diff(at)
            full = np.flatnonzero(n)
            signatures: list = [None] * len(n)
            keys = np.zeros((2, len(n)), np.int64)
            if len(full):
                for i, row in zip(full, min_max_signatures(hashes, at[full])):
                    signatures[i] = row.tobytes()
                keys[0, full] = np.add.reduceat(hashes, at[full]).view(np.int64)
                keys[1, full] = np.add.reduceat(mix(hashes), at[full]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(n, pa.int64()), pa.array(keys[0]), pa.array(keys[1]),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "key_a", "key_b", "signature"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, at = shingle_sets(part["text"], words)
            sets = [hashes[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _confirm(percent: int):
    """Keep the pairs whose full sets have 100 * intersection >= percent * union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch["set_a"], batch["set_b"])):
                both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)))
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _link_in_block(percent: int):
    """Compare the full sets of all documents of a block; each is linked to the least one it reaches."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
        size = np.array([len(x) for x in sets], np.float32)
        owner = np.repeat(np.arange(len(sets)), size.astype(np.int64))
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles that documents share matter; they are numbered anew.
        shared = count > 1
        number = np.cumsum(shared) - 1
        owner, column = owner[shared[column]], number[column[shared[column]]]
        by = np.argsort(column, kind="stable")
        owner, column = owner[by], column[by]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, (first, first + COLUMNS))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            common += has @ has.T
        linked = 100 * common >= percent * (size[:, None] + size - common)
        np.fill_diagonal(linked, True)
        root = np.arange(len(sets))
        while True:  # each document takes the least root around it
            now = np.where(linked, root, len(sets)).min(1)
            now = now[now]
            if (now == root).all():
                break
            root = now
        ids = block["id"].to_numpy()
        return pa.table({"a": ids, "b": ids[root]}).filter(pa.array(root != np.arange(len(sets))))
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the sets of their ``words``-word shingles (A-Z lower-cased,
    whole texts) have a Jaccard similarity of at least ``percent`` / 100. ``component_id``
    is the least doc_id reachable over links, and ``kept`` marks the document that bears it.

    A null or wordless text has no shingles and is linked with nothing. A null doc_id gives
    a null component and is kept. Rows that repeat a doc_id share its component. Columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    # Every joined table grows with the documents. Merge joins keep them on the executors, where a
    # broadcast would first collect its table on the driver.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketch = stored(texts.mapInArrow(_sketch(words), "id long, n_shingles long, key_a long, key_b long, signature binary"),
                    "sketch")
    # Equal sets: one representative goes on.
    distinct = stored(sketch.where("n_shingles > 0 AND id IS NOT NULL").groupBy("key_a", "key_b")
                      .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                           F.first("signature").alias("signature")), "distinct")
    bands = distinct.select("id", "n_shingles", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("signature", b * (2 * ROWS) + 1, F.lit(2 * ROWS))))).alias("band", "key"))
    hubs = (bands.groupBy("band", "key").agg(F.min(F.struct("id", "n_shingles")).alias("hub"), F.count("*").alias("size"))
            .where("size > 1"))
    buckets = stored(bands.join(hubs.hint("merge"), ["band", "key"]), "buckets")

    near_size = (100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles"))
    to_hub = buckets.where(near_size & (F.col("id") != F.col("hub.id"))).select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
    met = buckets.select("id").distinct()
    sets = stored(texts.join(met.hint("merge"), "id", "left_semi").mapInArrow(_sets(words), "id long, shingles binary"), "sets")

    links = stored(to_hub.distinct().join(sets.toDF("b", "set_b").hint("merge"), "b")
                   .join(sets.toDF("a", "set_a").hint("merge"), "a")
                   .mapInArrow(_confirm(percent), "a long, b long"), "links")
    parts = connected_components(links)

    # Buckets whose members are still apart: the documents that such buckets hold together are
    # compared exactly, each document once with each block of its cluster.
    labelled = buckets.join(parts.hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = (labelled.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "key"))
    clusters = connected_components(buckets.join(apart.hint("merge"), ["band", "key"]).select("id", F.col("hub.id").alias("hub")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cells = (clusters.join(sizes.hint("merge"), "component").withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", F.col("component").alias("cluster"), F.least("part", "other").alias("one"),
                     F.greatest("part", "other").alias("two")).join(sets.hint("merge"), "id"))
    more = stored(cells.groupBy("cluster", "one", "two").applyInArrow(_link_in_block(percent), "a long, b long"), "links")
    merged = connected_components(parts.union(more))

    by_set = distinct.join(merged.hint("merge"), "id", "left").select("key_a", "key_b", F.coalesce("component", "id").alias("component"))
    return (sketch.drop("signature").join(by_set.hint("merge"), ["key_a", "key_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
