"""Remove passages that repeat anywhere in a corpus.

First pass: every window of ``window`` words is stood for by its anchor, the least hash among
the short word runs inside it. Equal windows have equal anchors at different places, so the
number of places of an anchor never falls below the number of places of a window. Each
partition counts its anchors in a count-min sketch; the merged sketch, of a fixed size, goes to
all tasks. Second pass: only windows that the sketch estimates as repeated are grouped exactly.
Neighbouring windows with one anchor travel as one row, and a row that repeats as a whole
settles all its windows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.storage import stored
from tourlens.llm.words import Words, mix, run_hashes, text_bytes, text_slices, words_of

WINDOW = 35
# Words in the runs from which a window's anchor is chosen; about one word in 12 is an anchor.
ANCHOR_WORDS = 12
# Two rows of 2**SKETCH_BITS cells, kept as one bit each after merging: 32 MB. The sketch works
# best with fewer anchors than cells; with more, more windows are grouped, and none is lost.
SKETCH_BITS = 27
_SLICES = 128
_FLUSH = 2_000_000


def _sliding(values: np.ndarray, length: int, best: Callable) -> np.ndarray:
    """``best`` over every ``length`` consecutive values, by doubling."""
    width = 1
    while 2 * width <= length:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return best(values[:-rest], values[rest:]) if rest else values


def window_anchors(found: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each word (0 where none fits into the text), and all anchors by place."""
    gram = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - gram + 1)
    grams = np.maximum(run_hashes(hashes, at, at + gram), np.uint64(1))
    span = window - gram + 1
    anchors = _sliding(grams, span, np.minimum)
    text_end = np.repeat(found.first[1:], found.counts())[:len(anchors)]
    anchors[text_end < np.arange(len(anchors)) + window] = 0
    around = np.pad(anchors, span - 1)
    return anchors, grams[_sliding(around, span, np.maximum) == grams]


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - SKETCH_BITS)
    return (anchors >> shift).astype(np.int64), (mix(anchors) >> shift).astype(np.int64) + (1 << SKETCH_BITS)


def _count(window: int):
    """The partition's sketch: its cells, twice where it counts two or more, by slice."""
    size = (2 << SKETCH_BITS) // _SLICES

    def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate([c for p in parts for c in _cells(p)]), return_counts=True)
        cells = np.repeat(cells, np.minimum(counts, 2))
        bounds = np.searchsorted(cells, np.arange(_SLICES + 1) * size)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(_SLICES, dtype=np.int32)),
             pa.array([(cells[a:b] % size).astype(np.uint32).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["slice", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in text_slices(batches):
            found = words_of(part["text"])
            parts.append(window_anchors(found, found.hashes(), window)[1])
            held += len(parts[-1])
            if held > _FLUSH:
                yield rows(parts)
                parts, held = [], 0
        if held:
            yield rows(parts)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, one bit for each cell: whether all partitions together count two or more."""
    size = (2 << SKETCH_BITS) // _SLICES
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
            total = counts.setdefault(key, np.zeros(size, np.uint8))
            cells = np.frombuffer(cells.as_buffer(), np.uint32)
            total[cells] = np.minimum(total[cells] + 1, 2)
            total[cells[1:][cells[1:] == cells[:-1]]] = 2
    for key, total in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])],
                                         ["slice", "bits"])


def _candidates(window: int, sketch):
    """Runs of neighbouring windows with one anchor that the sketch estimates as repeated."""
    def repeated(anchors: np.ndarray) -> np.ndarray:
        bits = sketch.value
        hit = anchors != 0
        for cells in _cells(anchors):
            hit &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return hit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = words_of(part["text"])
            hashes = found.hashes()
            anchors = window_anchors(found, hashes, window)[0]
            at = np.flatnonzero(repeated(anchors))
            if not len(at):
                continue
            opens = np.ones(len(at), bool)
            opens[1:] = (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]])
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(at)) - 1
            doc = np.searchsorted(found.first, at[first], "right") - 1
            yield pa.RecordBatch.from_arrays([
                part["id"].take(pa.array(doc)), part["tag"].take(pa.array(doc)),
                pa.array((at[first] - found.first[doc]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                pa.array(anchors[at[first]].view(np.int64)),
                pa.array(run_hashes(hashes, at[first], at[last] + window).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)),
                                         pa.array(run_hashes(hashes, at, at + window).view(np.int64)))],
                ["id", "tag", "start", "n", "anchor", "run", "windows"])
    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = words_of(part["text"])
            spans = part["spans"]
            doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            start = flat.field("start").to_numpy(zero_copy_only=False) + found.first[doc]
            edge = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + flat.field("n").to_numpy(zero_copy_only=False) + window - 1, -1)
            removed = np.cumsum(edge)[:-1] > 0

            # Kept words with one byte after each, which becomes the space before the next.
            _, offsets = text_bytes(part["text"])
            text_end = np.repeat(offsets[1:], found.counts())
            begin, end = found.start[~removed], found.end[~removed]
            inner = end < text_end[~removed]
            data = found.data.copy()
            data[end[inner]] = 32
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, begin, 1)
            np.add.at(inside, end + inner, -1)
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            out, at = data[inside].tobytes(), np.concatenate(([0], np.cumsum(inside)))[offsets]
            texts = [out[a:b].removesuffix(b" ") for a, b in zip(at, at[1:])]
            gone = np.concatenate(([0], np.cumsum(removed)))[found.first]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(found.counts().astype(np.int64)), pa.array(np.diff(gone).astype(np.int64))],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, the ``text`` that is kept, ``n_words``, ``n_removed``.

    A word goes if it lies in a run of ``window`` words whose sequence also starts anywhere
    else in the corpus, in the same document too. Runs are judged on the input. The kept
    words are joined by single spaces.

    A null text has no words and gives an empty one. Rows that repeat a doc_id are judged as
    documents of their own; a null doc_id stays null. Other columns are not looked at.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                        F.xxhash64("text").alias("tag"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = (texts.select("text").mapInArrow(_count(window), "slice int, cells binary")
              .repartition("slice").mapInArrow(_merge, "slice int, bits binary"))
    bits = np.zeros((2 << SKETCH_BITS) // 8, np.uint8)
    for row in sketch.toLocalIterator():  # _SLICES rows, 32 MB in all
        part = np.frombuffer(row["bits"], np.uint8)
        bits[row["slice"] * len(part):][:len(part)] = part
    shared = spark.sparkContext.broadcast(bits)

    runs = stored(texts.select("id", "tag", "text").mapInArrow(
        _candidates(window, shared),
        "id long, tag long, start int, n int, anchor long, run long, windows array<long>"), "runs")
    # The same run in two places repeats all its windows. A run that is alone may still share
    # some windows with other runs of its anchor.
    distinct = stored(runs.groupBy("anchor", "run")
                      .agg((F.count("*") > 1).alias("whole"), F.first("windows").alias("windows")), "distinct")
    lone = distinct.where("NOT whole").select("anchor").distinct()
    windows = (distinct.join(lone, "anchor", "left_semi")
               .select("anchor", "run", "whole", F.posexplode("windows").alias("i", "words")))
    met = (windows.groupBy("anchor", "words").agg(F.count("*").alias("places"), F.max("whole").alias("whole"))
           .where("places > 1 OR whole").select("anchor", "words"))
    single = windows.where("NOT whole").join(met, ["anchor", "words"]).select("anchor", "run", "i", F.lit(1).alias("length"))
    whole = distinct.where("whole").select("anchor", "run", F.lit(0).alias("i"), F.lit(None).cast("int").alias("length"))
    spans = (runs.drop("windows").join(single.union(whole), ["anchor", "run"])
             .groupBy("id", "tag").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("i")).alias("start"), F.coalesce("length", "n").alias("n"))).alias("spans")))
    return (texts.join(spans, ["id", "tag"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove(window), "doc_id long, text string, n_words long, n_removed long"))
