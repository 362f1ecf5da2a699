"""Words of whole texts as numpy arrays: boundaries and 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of characters other than space and the control characters
U+0009 to U+000D. The functions here run inside Spark tasks; they look at one Arrow
batch at a time and never cut a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at a time; a longer single text is hashed alone.
SLICE_BYTES = 2_000_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**64, 256, dtype=np.uint64)

# An odd number and its inverse modulo 2**64: powers of both turn differences of
# running sums into hashes that don't depend on where a run of items stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: a bijection of 64-bit values that spreads every bit."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; what a usual slice of text needs is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``items[start:end]`` for each pair of bounds; equal runs get equal hashes."""
    total = np.zeros(len(items) + 1, dtype=np.uint64)
    np.cumsum(items * powers(BASE, len(items)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(items) + 1)[starts])


@dataclass
class Words:
    """Words of some texts: byte bounds in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # len(texts) + 1 positions in start

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and len(texts) + 1 offsets; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes with ``inside`` set that don't cross the bounds of a text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~inside[:-1]
    closes[:-1] = ~inside[1:]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(inside & opens)
    return Words(data, start, np.flatnonzero(inside & closes) + 1, np.searchsorted(start, offsets))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    return runs(LOWER[data] if lower else data, offsets, ~SPACE[data])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that a slice holds about ``size`` bytes of ``column``."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
