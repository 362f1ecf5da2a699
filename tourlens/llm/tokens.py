"""Token ids of many texts: what texts have in common is encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tourlens.llm.words import LOWER, SPACE, run_hashes, text_bytes, text_slices

# Distinct pieces of text whose ids a task remembers; beyond it, it starts afresh.
REMEMBERED = 400_000
SLICE_BYTES = 1_000_000

_BYTE_VALUES = np.random.Generator(np.random.PCG64(99)).integers(1, 2**64, 256, dtype=np.uint64)
_LETTER, _DIGIT, _MARK = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_DIGIT[48:58] = True
_MARK[33:127] = ~(_LETTER | _DIGIT)[33:127]
_MARK[39] = False  # an apostrophe may belong to the letters around it


class WordEncoder:
    """Ids by a BPE tokenizer that lower-cases, drops white space and splits at digits and marks.

    No token of such a tokenizer reaches over white space, a digit, or from a letter to a mark
    other than an apostrophe, so a text's ids are those of its pieces between such places.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added), re.IGNORECASE) if added else None
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = self.ids[:0]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        n = np.array([len(ids) for ids in found], np.int32)
        known = np.concatenate((self.known, hashes))
        at = np.concatenate((self.at, (len(self.ids) + np.cumsum(n) - n).astype(np.int32)))
        by = np.argsort(known)
        self.known, self.at, self.n = known[by], at[by], np.concatenate((self.n, n))[by]
        self.ids = np.concatenate((self.ids, np.array([i for ids in found for i in ids], self.ids.dtype)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and len(texts) + 1 offsets into them."""
        data, offsets = text_bytes(texts)
        if self.added and self.added.search(data.tobytes()):  # such a token counts before anything is split
            found = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return (np.array([i for ids in found for i in ids], self.ids.dtype),
                    np.concatenate(([0], np.cumsum([len(ids) for ids in found]))).astype(np.int64))
        if not len(data):
            return self.ids[:0], np.zeros(len(offsets), np.int64)
        data = LOWER[data]
        space, digit = SPACE[data], _DIGIT[data]
        opens = np.ones(len(data) + 1, bool)
        opens[1:-1] = space[:-1] | space[1:] | digit[:-1] | digit[1:] | (_LETTER[data[:-1]] & _MARK[data[1:]])
        opens[offsets] = True
        bounds = np.flatnonzero(opens)
        inside = ~space[bounds[:-1]]
        start, end = bounds[:-1][inside], bounds[1:][inside]
        distinct, first, which = np.unique(run_hashes(_BYTE_VALUES[data], start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[start[i]:end[i]].decode() for i in first[new]])
        row = np.searchsorted(self.known, distinct)[which]
        n = self.n[row]
        total = np.concatenate(([0], np.cumsum(n, dtype=np.int64)))
        ids = self.ids[np.repeat(self.at[row] - total[:-1], n) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


def encoded_slices(batches: Iterator[pa.RecordBatch], encoder) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``doc_id``, ids and their offsets for slices of the batches; memory that a batch took is given back."""
    for batch in batches:
        for part in text_slices([batch], size=SLICE_BYTES):
            yield part["doc_id"], *encoder.encode(part["text"])
        pa.default_memory_pool().release_unused()
