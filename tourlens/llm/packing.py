"""Pack documents into training sequences along a space-filling curve.

Each document's hashed words are projected to a few dimensions. A Hilbert curve through
them gives a sort key under which neighbours are alike, and sequences are cut from the
documents in that order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tourlens.llm.storage import stored
from tourlens.llm.words import mix, run_hashes, text_bytes, text_slices, words_of

SEQUENCE = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 12

# Distinct pieces of text whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 600_000
SLICE_BYTES = 500_000

_BYTE_VALUES = np.random.Generator(np.random.PCG64(99)).integers(1, 2**64, 256, dtype=np.uint64)
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[33:127] = ~_LETTER[33:127]
_MARK[48:58] = False


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``points`` (integers below ``2**bits``)."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            high = (x[axis] & top) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert keys of texts: sums of random signs of their words, one for each dimension."""
    found = words_of(texts, lower=True)
    hashes, n = mix(found.hashes()), found.counts()
    points = np.zeros((len(n), DIMENSIONS), np.int64)
    full = np.flatnonzero(n)
    for axis in range(DIMENSIONS if len(full) else 0):
        signs = (hashes >> np.uint64(axis) & np.uint64(1)).astype(np.int64) * 2 - 1
        level = np.add.reduceat(signs, found.first[:-1][full]) / n[full]
        points[full, axis] = (1 / (1 + np.exp(-8 * level)) * ((1 << BITS) - 1)).astype(np.int64)
    return hilbert_keys(points, BITS)


class PieceEncoder:
    """Token ids of many texts by a byte-level BPE tokenizer, each distinct piece encoded once.

    Such a tokenizer always starts a new pre-token at a space that a visible character follows, and
    at a punctuation mark after a letter, so the ids of a text are those of its pieces between
    such places.
    """

    def __init__(self, path_or_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(path_or_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)  # one character stands for each byte
        # Added tokens, such as an end of text, are found in a text before it is cut into words.
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        for i, token in added.items():
            self.token_bytes[i] = len(token)
        longest_first = sorted(added.values(), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first))) if added else None
        self.letter = len(self.tokenizer.encode(" a").ids)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16 if len(self.token_bytes) <= 1 << 16 else np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Many pieces are encoded as one text; its tokens end where they end.

        A piece that starts with a mark follows a letter there, which is then passed over. One that
        starts otherwise begins a text, and is encoded alone.
        """
        first = np.array([p[0] for p in pieces], np.uint8)
        joined = (first == 32) | _MARK[first]
        order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
        lead = int(joined.sum())
        before = _MARK[first[order]] & (np.arange(len(order)) < lead)
        parts = [(b" a" if mark else b"") + pieces[i] for i, mark in zip(order, before)]
        texts = [b"".join(parts[a:min(a + 2000, lead)]).decode() for a in range(0, lead, 2000)]
        encoded = self.tokenizer.encode_batch_fast(texts + [p.decode() for p in parts[lead:]], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int64) for e in encoded])
        ends = np.cumsum(self.token_bytes[ids])
        stops = np.searchsorted(ends, np.cumsum([len(p) for p in parts])) + 1
        starts = np.concatenate(([0], stops[:-1])) + before * self.letter
        known = np.concatenate((self.known, hashes[order]))
        at = np.concatenate((self.at, (starts + len(self.ids)).astype(np.int32)))
        n = np.concatenate((self.n, (stops - starts).astype(np.int32)))
        by = np.argsort(known)
        self.known, self.at, self.n = known[by], at[by], n[by]
        self.ids = np.concatenate((self.ids, ids.astype(self.ids.dtype)))

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bounds (start, end) of the added tokens in the texts."""
        raw = data.tobytes()
        if self.added is None or not self.added.search(raw):
            return np.zeros((0, 2), np.int64)
        found = [m.span() for a, b in zip(offsets.tolist(), offsets[1:].tolist()) for m in self.added.finditer(raw, a, b)]
        return np.array(found, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and len(texts) + 1 offsets into them."""
        data, text_offsets = text_bytes(texts)
        if not len(data):
            return self.ids[:0], np.zeros(len(text_offsets), np.int64)
        # What stands before, between and after added tokens is encoded like texts of their own.
        added = self._added_tokens(data, text_offsets)
        offsets = np.sort(np.concatenate((text_offsets, added.ravel()))) if len(added) else text_offsets
        opens = np.zeros(len(data), bool)
        after = data[1:]
        # 0xC2 and 0xE1 to 0xE3 may start a wide white space character.
        opens[:-1] = (data[:-1] == 32) & (after > 32) & (after != 0xC2) & ((after < 0xE1) | (after > 0xE3))
        opens[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
        opens[1:] |= _MARK[after] & _LETTER[data[:-1]]
        for a, b in added:
            opens[a:b] = False
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        hashes = run_hashes(_BYTE_VALUES[data], start, end)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[start[i]:end[i]] for i in first[new]])
        row = np.searchsorted(self.known, distinct)[which]
        n = self.n[row]
        total = np.concatenate(([0], np.cumsum(n, dtype=np.int64)))
        ids = self.ids[np.repeat(self.at[row] - total[:-1], n) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, text_offsets)]


def _tokenize(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder goes with the task: Spark keeps the worker process for later ones.
        encoder = PieceEncoder(tokenizer.value)
        for batch in batches:
            for part in text_slices([batch], size=SLICE_BYTES):
                ids, at = encoder.encode(part["text"])
                rows = [ids[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(curve_keys(part["text"])), pa.array(rows, pa.binary())], ["doc_id", "curve", "ids"])
            pa.default_memory_pool().release_unused()
    return run


def _cut(length: int, width: int):
    """Fill sequences one after another; what is left at the end fills ever shorter powers of two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        held: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of documents not yet placed
        waiting = 0

        def fill(size: int, out: list) -> None:
            nonlocal held, waiting, sequence
            at, used = 0, 0
            while at < size:
                doc, start, ids, total = held[used]
                piece = ids[:size - at]
                out.append((doc, start, len(piece), piece.tobytes(), total, sequence, at))
                at += len(piece)
                if len(piece) < len(ids):
                    held[used] = (doc, start + len(piece), ids[len(piece):], total)
                else:
                    used += 1
            held, waiting, sequence = held[used:], waiting - size, sequence + 1

        def rows(out: list) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        out: list[tuple] = []
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.append(np.frombuffer(ids.as_buffer(), f"<u{width}").astype("<u4"), np.uint32(END_OF_DOCUMENT))
                held.append((doc, 0, ids, len(ids)))
                waiting += len(ids)
                while waiting >= length:
                    fill(length, out)
                if len(out) >= 2000:
                    yield rows(out)
                    out = []
        while waiting:
            fill(1 << waiting.bit_length() - 1, out)
        if out:
            yield rows(out)
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens, a power of two.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A document's ids are those of ``tokenizer_json`` (the content of a byte-level BPE tokenizer's
    file), then ``END_OF_DOCUMENT``. Every id lies in exactly one piece.

    Documents follow each other along a Hilbert curve. Sequences are full; the last tokens of a
    partition make shorter ones whose lengths are powers of two, so nothing is padded.

    An empty or null text gives only the end id. Rows that repeat a doc_id are packed each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    width = PieceEncoder(tokenizer_json).ids.itemsize
    tokens = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_tokenize(shared), "doc_id long, curve long, ids binary"), "tokens")
    # The id in the sort key spreads equal documents over partitions.
    return (tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .mapInArrow(_cut(length, width), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                      "sequence_id long, offset long"))
