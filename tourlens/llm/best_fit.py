"""Pack whole documents into as few sequences as possible by linear grouping.

How documents are laid out depends only on how many there are of each length, and a sequence
bounds the length, so a table of at most a few thousand counts is planned on, whatever the size
of the corpus:

1. Long pieces fall into groups of equal number. Within a group lengths are rounded up to the
   greatest, which leaves few different sizes.
2. A linear program over these sizes finds which combinations fill sequences best, and how often
   to use each.
3. Actual pieces take the places of the rounded ones. The room they leave, and new sequences,
   take the short pieces: longest first, each into the fullest sequence it fits.

Every piece then looks up its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlens.llm.storage import stored
from tourlens.llm.tokens import WordEncoder, encoded_slices

SEQUENCE = 2048
END_OF_DOCUMENT = 0

# The most sizes that long pieces are rounded to.
GROUPS = 64
# A piece is long if at most this many of its length share a sequence. Which is better depends on
# the corpus: with many short pieces to fill up with, only the longest need a combination of sizes.
MOST_LONG = (1, 3)


def _best_combination(sizes: np.ndarray, value: np.ndarray, room: int, most: int) -> np.ndarray:
    """How many of each size, ``most`` in all, to put into ``room`` for the greatest total value."""
    before = np.arange(room + 1) - sizes[:, None]
    best, taken = np.zeros(room + 1), []
    for _ in range(most):
        with_one = np.where(before >= 0, best[before] + value[:, None], -1)
        which = with_one.argmax(0)
        gain = with_one[which, np.arange(room + 1)]
        taken.append(np.where(gain > best + 1e-12, which, -1))
        best = np.maximum(best, gain)
    counts, at = np.zeros(len(sizes), np.int64), room
    for which in reversed(taken):
        if which[at] >= 0:
            counts[which[at]] += 1
            at -= sizes[which[at]]
    return counts


def combinations(sizes: np.ndarray, demand: np.ndarray, room: int, most: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes that fit ``room``, and how many sequences to fill with each.

    The linear program starts from sequences of one size and takes in the most valuable
    combination until none is worth more than a sequence. Its solution is rounded down.
    """
    columns = np.diag(np.maximum(1, np.minimum(room // sizes, most))).astype(float)
    for _ in range(20 * len(sizes)):  # more rounds gain next to nothing
        inverse = np.linalg.inv(columns)
        amounts = inverse @ demand
        value = inverse.sum(0)
        new = _best_combination(sizes, value, room, most)
        if new @ value <= 1 + 1e-7:
            break
        change = inverse @ new
        steps = np.where(change > 1e-9, np.maximum(amounts, 0) / np.maximum(change, 1e-9), np.inf)
        columns[:, np.argmin(steps)] = new
    amounts = np.floor(np.linalg.inv(columns) @ demand + 1e-7).astype(np.int64)
    # Rounding errors may not ask for more than there is.
    left, found = demand.copy(), []
    for column, n in zip(columns.T.astype(np.int64), amounts):
        n = min([int(n), *(left[column > 0] // column[column > 0])])
        if n > 0:
            left -= n * column
            found.append((column, n))
    return found


class _Layout:
    """Places given out so far, and the room left in runs of sequences that are filled alike."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size = size
        self.left = counts.copy()
        self.given = np.zeros_like(counts)
        self.sequences = 0
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by room left: (first sequence, number)
        self.places: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, sequence: int, n: int, offset: int) -> None:
        """One piece of ``length`` at ``offset`` in each of ``n`` sequences."""
        self.places.append((length, int(self.given[length]), n, sequence, offset))
        self.given[length] += n
        self.left[length] -= n

    def fill(self, length: int, sequence: int, n: int, room: int, each: int) -> None:
        """``each`` pieces of ``length`` into every one of ``n`` sequences."""
        for i in range(each):
            self.put(length, sequence, n, self.size - room + i * length)
        self.room[room - each * length].append((sequence, n))

    def best_fit(self, length: int) -> None:
        """All pieces of ``length`` that are left, each where the least room stays."""
        room = length
        while self.left[length]:
            while room <= self.size and not self.room[room]:
                room += 1
            m = int(self.left[length])
            if room > self.size:
                room = self.size
                n = -(-m // (room // length))
                self.room[room].append((self.sequences, n))
                self.sequences += n
            sequence, n = self.room[room].pop()
            each = min(room // length, m)
            full = min(n, m // each)
            if n > full:
                self.room[room].append((sequence + full, n - full))
            self.fill(length, sequence, full, room, each)


def plan(counts: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Places for ``counts[l]`` pieces of every length l up to ``size``.

    Rows of (length, first, n, sequence, offset): pieces number first to first + n - 1 of that
    length lie at ``offset`` in n sequences, from ``sequence`` on.
    """
    layouts = [_lay_out(counts.astype(np.int64), size, most) for most in MOST_LONG]
    return np.array(min(layouts, key=lambda found: found.sequences).places, np.int64).reshape(-1, 5)


def _lay_out(counts: np.ndarray, size: int, most: int) -> _Layout:
    layout = _Layout(counts, size)
    lengths = np.arange(size, size // (most + 1), -1)
    lengths = lengths[counts[lengths] > 0]
    ends = np.cumsum(counts[lengths])
    if len(ends):
        # Every group holds as many long pieces, the longest first; equal groups are one.
        bounds = np.unique(np.linspace(0, ends[-1], GROUPS + 1).astype(np.int64))
        greatest = lengths[np.searchsorted(ends, bounds[:-1], "right")]
        first = np.flatnonzero(np.diff(greatest, prepend=0))
        sizes, bounds = greatest[first], np.append(bounds[first], ends[-1])
        groups = []
        for a, b in zip(bounds, bounds[1:]):
            inside = np.minimum(ends, b) - np.maximum(ends - counts[lengths], a)
            groups.append([[int(length), int(n)] for length, n in zip(lengths, inside) if n > 0])
        for column, n in combinations(sizes, np.diff(bounds), size, most):
            _substitute(layout, groups, column, n)
    for length in range(size, 0, -1):
        layout.best_fit(length)
    return layout


def _substitute(layout: _Layout, groups: list[list[list[int]]], column: np.ndarray, n: int) -> None:
    """Fill ``n`` sequences with actual pieces of the groups that ``column`` counts."""
    slots = []
    for group, times in zip(groups, column):
        for _ in range(times):
            need, runs = n, []
            while need:
                take = min(need, group[-1][1])
                runs.append([group[-1][0], take])
                group[-1][1] -= take
                need -= take
                if not group[-1][1]:
                    group.pop()
            slots.append(runs[::-1])
    while slots[0]:
        same = min(runs[-1][1] for runs in slots)
        offset = 0
        for runs in slots:
            layout.put(runs[-1][0], layout.sequences, same, offset)
            offset += runs[-1][0]
            runs[-1][1] -= same
            if not runs[-1][1]:
                runs.pop()
        layout.room[layout.size - offset].append((layout.sequences, same))
        layout.sequences += same


def _pieces(tokenizer, size: int):
    """Token ids cut into pieces, numbered among the pieces of the same length in this task."""
    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        part = TaskContext.get().partitionId()
        for docs, ids, at in encoded_slices(batches, WordEncoder(tokenizer.value)):
            end = np.array([END_OF_DOCUMENT], ids.dtype)
            rows = []
            for doc, a, b in zip(docs.to_pylist(), at.tolist(), at[1:].tolist()):
                whole = np.concatenate((ids[a:b], end))
                for piece, start in enumerate(range(0, len(whole), size)):
                    cut = whole[start:start + size]
                    rows.append((doc, piece, start, len(cut), cut.tobytes(), part, int(seen[len(cut)])))
                    seen[len(cut)] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return run


def _place(places, width: int):
    """Each piece's sequence and offset, by its length and number; its ids as 32-bit integers."""
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, nth = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "nth"))
            row = table[np.searchsorted(keys, length << 48 | nth, "right") - 1]
            ids = [np.frombuffer(x.as_buffer(), f"<u{width}").astype("<u4").tobytes() for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["piece"], batch["start"], pa.array(length), pa.array(ids, pa.binary()),
                 pa.array(row[:, 3] + nth - row[:, 1]), pa.array(row[:, 4])], names)
    return run


def pack_whole_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE) -> DataFrame:
    """Pieces of documents in as few sequences of at most ``size`` tokens as the method finds.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the
    sequence, gapless from 0. A document's ids are those of ``tokenizer_json`` (the content of
    the file of a tokenizer as in ``tokens.WordEncoder``), then ``END_OF_DOCUMENT``. Only a
    document longer than ``size`` is cut, into pieces of ``size``; its last may be shorter.

    An empty or null text gives only the end id. Rows that repeat a doc_id are packed each.
    An empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    width = WordEncoder(tokenizer_json).ids.itemsize
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(context.broadcast(tokenizer_json), size),
        "doc_id long, piece int, start long, length int, ids binary, part int, nth long"), "pieces")
    # Numbers go on from part to part. One length has at most one row here for each part.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).select(
        "part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece_counts")
    counts = np.zeros(size + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        counts[row["length"]] = row["n"]
    places = plan(counts, size)
    places = context.broadcast(places[np.lexsort((places[:, 1], places[:, 0]))])
    numbered = pieces.join(parts.drop("n"), ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    return numbered.select("doc_id", "piece", "start", "length", "ids", "nth").mapInArrow(
        _place(places, width), "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
