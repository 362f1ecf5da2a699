"""Whole documents in few sequences: the plan on counts, and the ids against the tokenizer itself."""

from __future__ import annotations

import bisect
import collections
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tourlens.llm.best_fit import pack_whole_documents, plan
from tourlens.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_are_those_of_the_tokenizer(tokenizer_json, texts):
    odd = ["don't 'S x''s a.'s 12ab3 a_b'll L'\u00c9t\u00e9 \u2019s it\u2019s \u2026. \u2014're", "E\u0301 \u0301x \u00df. x\u0338 3\u20e3 A\u3000B", None,
           "", " \n", "end\u00df.", "A1!?b"]
    special = ["<|endoftext|> Hi <|ENDOFTEXT|>", "plain"]
    encoder, tokenizer = WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for some in (odd, special, list(texts.values()), [None], []):
        ids, at = encoder.encode(pa.array(some, pa.string()))
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


def best_fit_decreasing(lengths, size: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else size
        bisect.insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize("least,n,size", [(1, 0, 64), (1, 1, 64), (1, 2000, 64), (20, 3000, 64), (300, 3000, 2048), (2048, 9, 2048)])
def test_plan_gives_every_piece_a_place(least, n, size):
    lengths = np.random.default_rng(least).integers(least, size + 1, n)
    filled, numbers = collections.Counter(), collections.defaultdict(list)
    for length, first, count, sequence, offset in sorted(plan(np.bincount(lengths, minlength=size + 1), size).tolist(), key=lambda r: r[4]):
        for i in range(count):
            assert filled[sequence + i] == offset
            filled[sequence + i] += length
            numbers[length].append(first + i)
    assert all(total <= size for total in filled.values())
    assert {k: sorted(v) for k, v in numbers.items()} == {k: list(range(c)) for k, c in collections.Counter(lengths.tolist()).items()}
    assert len(filled) <= best_fit_decreasing(lengths.tolist(), size)


def test_packing_is_a_round_trip(spark, docs, texts, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_whole_documents(docs.repartition(5), tokenizer_json).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    assert pieces.keys() == texts.keys()
    lengths = []
    for i, text in texts.items():
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert [p[:2] for p in sorted(pieces[i])] == [(k, 2048 * k) for k in range(-(-len(want) // 2048))]
        assert b"".join(p[2] for p in sorted(pieces[i])) == want.tobytes()
        lengths += [len(p[2]) // 4 for p in pieces[i]]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= best_fit_decreasing(lengths, 2048)


def test_repeated_rows_and_empty_table(docs, no_docs, tokenizer_json):
    twice = docs.where("doc_id = 403").union(docs.where("doc_id = 403"))
    rows = pack_whole_documents(twice, tokenizer_json).collect()
    assert len(rows) == 2 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 2
    assert pack_whole_documents(no_docs, tokenizer_json).count() == 0
