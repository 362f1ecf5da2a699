"""Find and collapse stretches of text that repeat themselves, on a grammar of the words.

A run is a stretch of words with period q: words q apart are the same. Re-Pair replaces pairs of
neighbouring symbols that occur again and again by a new symbol, until one symbol derives each
stretch of text. Every run crosses the boundary between the two parts of exactly one symbol that
derives all of it. So runs are looked for once at the boundary of each symbol, and hold wherever
the symbol stands. Runs that end where a symbol ends may go on in the text; the symbol around
them has the longer one, and only the longest are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.words import BASE, INVERSE, mix, powers, run_hashes, text_bytes, text_slices, words_of

SLICE_BYTES = 1_000_000
# Every stretch of this many words in a run occurs again, one period away.
GRAM = 8


def _may_repeat(hashes: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Words that may lie in a run: at least ``least`` on end whose ``GRAM`` words all occur again in the text."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(doc[GRAM - 1:] == doc[:len(doc) - GRAM + 1]) if len(doc) >= GRAM else np.zeros(0, np.int64)
    grams = run_hashes(hashes, at, at + GRAM) ^ mix(doc[at].astype(np.uint64) + np.uint64(1))
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    at = at[counts[which] > 1]
    opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    ends = np.append(opens[1:], len(at))
    long = ends - opens + GRAM - 1 >= least
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, at[opens[long]], 1)
    np.add.at(edge, at[ends[long] - 1] + GRAM, -1)
    # Two stretches that touch stay apart only in different texts, which the caller keeps apart.
    return np.cumsum(edge[:-1]) > 0


class _Equal:
    """Whether stretches of words are equal, by hashes of all beginnings."""

    def __init__(self, items: np.ndarray):
        self.total = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * powers(BASE, len(items)), out=self.total[1:])
        self.back = powers(INVERSE, len(items) + 1)

    def __call__(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return ((self.total[a + length] - self.total[a]) * self.back[a]) == ((self.total[b + length] - self.total[b]) * self.back[b])

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal, forwards or (``way`` -1) backwards."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self(a, b, middle) if way > 0 else self(a - middle, b - middle, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _boundary_runs(equal: _Equal, begin, middle, end, least: int, times: int) -> tuple[np.ndarray, ...]:
    """Runs that cross ``middle`` within ``begin`` to ``end``: which symbol, start, end and smallest period.

    A run of three periods holds two equal blocks of one period before, around or after the boundary.
    """
    longest = (end - begin) // times
    which = np.repeat(np.arange(len(begin)), longest)
    q = np.arange(len(which)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    found = []
    for blocks in (-2, -1, 0):
        a = middle[which] + blocks * q
        fits = np.flatnonzero((a >= begin[which]) & (a + 2 * q <= end[which]))
        hit = fits[equal(a[fits], a[fits] + q[fits], q[fits])]
        w, p, a = which[hit], q[hit], a[hit]
        left = equal.reach(a, a + p, a - begin[w], -1)
        right = equal.reach(a, a + p, end[w] - a - p, 1)
        long = left + p + right >= np.maximum(least, times * p)
        found.append(np.stack((w, a - left, a + p + right, p))[:, long])
    found = np.concatenate(found, 1)
    return tuple(_smallest_period(found))


def _smallest_period(runs: np.ndarray) -> np.ndarray:
    """Of rows (key, start, end, period) with equal key, start and end, the one with the least period."""
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(0)
    return runs[:, new]


def _pairs_to_replace(symbol: np.ndarray, inside: np.ndarray, fewest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none over another, and which pair stands there.

    Only pairs that are ``inside`` one text and occur ``fewest`` times count. Frequent ones go
    first, by powers of two; chance decides between pairs that are about as frequent.
    """
    distinct, which, counts = np.unique(symbol[:-1] * (symbol.max() + 1) + symbol[1:], return_inverse=True, return_counts=True)
    level = (np.log2(counts).astype(np.uint64) + np.uint64(1)) << np.uint64(57)
    rank = np.where(inside & (counts[which] >= fewest), (level + (mix(distinct.astype(np.uint64)) >> np.uint64(7)))[which], np.uint64(0))
    # A pair is replaced where neither neighbour ranks higher; of the same pair in a row, every other.
    opens = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    around = np.pad(rank[opens], 1)
    top = (rank[opens] > around[:-2]) & (rank[opens] > around[2:])
    length = np.diff(np.append(opens, len(rank)))
    at = np.flatnonzero(np.repeat(top, length) & ((np.arange(len(rank)) - np.repeat(opens, length)) % 2 == 0))
    return at, which[at]


def find_runs(words: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """Maximal runs in ``words`` (64-bit hashes), none over the bounds of a ``text`` (its number at each word).

    Rows (start, end, smallest period) of runs of at least ``least`` words and ``times`` (3 or more) periods.
    """
    equal = _Equal(words)
    _, symbol = np.unique(words, return_inverse=True)
    begin, end = np.arange(len(words)), np.arange(len(words)) + 1
    fewest, found = 2, []  # first pairs that occur twice, then, to join what is left, all others
    while len(symbol) > 1:
        at, pair = _pairs_to_replace(symbol, text[begin[:-1]] == text[begin[1:]], fewest)
        if not len(at):
            if fewest == 1:
                break
            fewest = 1
            continue
        large = np.flatnonzero(end[at + 1] - begin[at] >= least)
        large = large[np.argsort(pair[large], kind="stable")]
        if len(large):
            # One place of each new symbol is searched; its runs hold at all of them.
            _, one, places = np.unique(pair[large], return_index=True, return_counts=True)
            start = begin[at[large]]
            which, *run = _boundary_runs(equal, start[one], begin[at[large[one]] + 1], end[at[large[one]] + 1], least, times)
            n = places[which]
            place = np.repeat(one[which], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            moved = start[place] - np.repeat(start[one[which]], n)
            first, last, period = (np.repeat(x, n) for x in run)
            found.append(np.stack((first + moved, last + moved, period)))
        end[at] = end[at + 1]
        symbol[at] = symbol.max() + 1 + pair
        stay = np.ones(len(symbol), bool)
        stay[at + 1] = False
        _, symbol = np.unique(symbol[stay], return_inverse=True)
        begin, end = begin[stay], end[stay]
    runs = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    # Of runs with one period, those inside another are parts of it.
    runs = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    reach = np.maximum.accumulate(runs[1] + runs[2] * (len(words) + 1))
    longest = np.ones(runs.shape[1], bool)
    longest[1:] = reach[1:] > reach[:-1]
    runs = runs[:, longest]
    return _smallest_period(np.concatenate((np.zeros((1, runs.shape[1]), np.int64), runs)))[1:].T


def _collapse(least: int, times: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            found = words_of(part["text"])
            hashes = found.hashes()
            at = np.flatnonzero(_may_repeat(hashes, found.first, least))
            doc = np.searchsorted(found.first, at, "right") - 1
            # Words that don't follow each other belong to different stretches.
            stretch = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0))
            start, end, period = find_runs(hashes[at], stretch, least, times).T
            owner, length = doc[start], end - start
            edge = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edge, at[start] + period, 1)
            np.add.at(edge, at[start] + length, -1)
            keep = np.cumsum(edge[:-1]) == 0
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
            first = at[start] - found.first[owner]
            runs = [[] for _ in range(part.num_rows)]
            for i in np.unique(owner):
                inside = slice(bounds[i], bounds[i + 1])
                runs[i] = [dict(zip(("start", "length", "period"), r))
                           for r in sorted(zip(first[inside].tolist(), length[inside].tolist(), period[inside].tolist()),
                                           key=lambda r: (r[0], r[2]))]
            data, offsets = text_bytes(part["text"])
            raw, texts = data.tobytes(), []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                words = raw[a:b].split()  # bytes are split at exactly the white space that parts words
                if runs[i]:
                    words = compress(words, keep[found.first[i]:found.first[i + 1]].tolist())
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(runs, kind)], ["doc_id", "text", "runs"])
    return run


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, the ``text`` without repetitions, and its ``runs``.

    ``runs`` lists (``start``, ``length``, ``period``), counted in words from 0, of every maximal run
    of at least ``least`` (24 or more) words and ``times`` (3 or more) periods, by start and period;
    ``period`` is the smallest. Of each run the first period stays, unless another run takes it. The
    kept words are joined by single spaces.

    A null text has no words and gives an empty one. Rows that repeat a doc_id are documents of
    their own; a null doc_id stays null. Other columns are not looked at.
    """
    if least < 24 or times < 3:
        raise ValueError("runs need 24 words and 3 periods at least")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse(least, times), "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>")
