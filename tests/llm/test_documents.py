"""Document operators against brute-force versions on made-up rows."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tourlens.llm.components import _large_star, _small_star
from tourlens.llm.language import UNDETERMINED, fit, forward_backward, identify_languages, train
from tourlens.llm.mixing import BLOCK_WORDS, apportion, cycled_weights, mix_sources, take_mix
from tourlens.llm.near_duplicates import near_duplicates
from tourlens.llm.packing import PieceEncoder, hilbert_keys, pack_documents
from tourlens.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall(text or "")


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, n):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(lower))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            root[a] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, words=n).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert root[404] == 403 and root[107] == 100


def test_near_duplicates_collect_no_table_on_the_driver(spark, docs):
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "a long, b long")
    for df in (_large_star(edges), _small_star(edges), near_duplicates(docs, words=2)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_passages_match_counted_windows(docs, texts):
    starts = collections.Counter(tuple(w[i:i + 35]) for w in map(words, texts.values()) for i in range(len(w) - 34))
    want = {}
    for i, t in texts.items():
        w = words(t)
        gone = set()
        for k in range(len(w) - 34):
            if starts[tuple(w[k:k + 35])] > 1:
                gone |= set(range(k, k + 35))
        want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert got == want
    assert want[300][2] == 60 and want[407][2] == 500


def test_repeated_rows_count_as_places(spark, docs):
    twice = docs.where("doc_id = 100").union(docs.where("doc_id = 100"))
    rows = remove_repeated_passages(twice).collect()
    assert len(rows) == 2 and all(r["n_removed"] == r["n_words"] for r in rows)


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs, cycled_weights(docs)).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 4 * BLOCK_WORDS
    # Sources below their cap share by weight: a has 5, b 2, c 1 and null 5 again.
    level = {s: target[s] / w for s, w in {"a": 5, "b": 2, "c": 1, None: 5}.items() if target[s] < 2 * size[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    again = mix_sources(docs.repartition(7), cycled_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_small_sources_get_their_share(spark):
    rows = [(1, "a b c d e f g", "small"), (2, "one two three", "tiny"), *[(i, "w " * 90, "large") for i in range(3, 60)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = collections.Counter()
    for r in mix_sources(docs, cycled_weights(docs)).collect():
        taken[r["source"]] += r["taken"]
    assert taken["small"] == 14 and taken["tiny"] == 6


@pytest.mark.parametrize("seats", [0, 1, 5, 17, 1000])
def test_seats_go_to_the_highest_quotients(spark, seats):
    votes = {"a": 53, "b": 24, "c": 24, "d": 23, "e": 1, "f": 0}
    quotients = sorted((-v / (2 * k + 1), party, k) for party, v in votes.items() if v for k in range(seats + 1))
    want = collections.Counter(party for _, party, _ in quotients[:seats])
    got = apportion(spark.createDataFrame(list(votes.items()), "party string, votes long"), [], ["party"], "votes", F.lit(seats))
    assert {r["party"]: r["quota"] for r in got.collect()} == {party: want[party] for party in votes}


def test_taken_texts_hold_the_taken_words(docs):
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs, cycled_weights(docs)).collect() if r["taken"]}
    got = collections.Counter()
    for r in take_mix(docs, cycled_weights(docs)).collect():
        got[r["doc_id"]] += len(words(r["text"]))
    assert got == taken


def test_rows_without_an_id_of_their_own_are_taken_each(spark):
    texts = [" ".join(f"{i}w{k}" for k in range(32 * (i % 3 + 1))) for i in range(9)]
    rows = spark.createDataFrame([([None, 7, i][i // 3], t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = take_mix(rows, cycled_weights(rows), share=2.0).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in got) == {([None, 7, i][i // 3], t): 2 for i, t in enumerate(texts)}


def test_packing_is_a_round_trip_without_padding(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        json = f.read()
    tokenizer = Tokenizer.from_str(json)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, json).collect():
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for i, t in texts.items():
        want = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(p[1] for p in sorted(pieces[i])) == want.tobytes()
        assert {p[2] for p in pieces[i]} == {len(want)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_added_tokens_keep_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        json = f.read()
    end = "<|endoftext|>"
    texts = [f"one{end}two", f"one  {end} two,{end}{end}\n", end, f"{end}'s é", "a <|endof", "text|> b", "", None, f"x <{end}> 1{end}2", "one two"]
    ids, at = PieceEncoder(json).encode(pa.array(texts))
    tokenizer = Tokenizer.from_str(json)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
        for i, k in enumerate(path):
            want[i, k] += weight
    got = forward_backward(scores, np.array([0, 4, 5]), change)
    assert got[:4] == pytest.approx(want / want.sum(1, keepdims=True))
    assert got[4] == pytest.approx(np.exp(scores[4]) / np.exp(scores[4]).sum())


def test_language_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.where("doc_id % 3 != 0"))
    rows = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    # A text that switches languages in the middle keeps both.
    longest = {r["lang"]: r["text"] for r in docs.where("lang in ('de', 'es')").orderBy("n_chars").collect()}
    mixed = spark.createDataFrame([(1, longest["de"][:2000] + " " + longest["es"][:2000])], "doc_id long, text string")
    assert identify_languages(mixed, model).first()["score"] < 0.8


def test_language_of_odd_texts(docs):
    model = fit(["one two three", "eins zwei drei"], ["en", "de"])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()}
    for i in (400, 401, 402, 409):
        assert got[i] == (UNDETERMINED, 0.0)
    assert got[403][0] == "en" and got[406][0] != UNDETERMINED


def test_empty_tables(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
    assert mix_sources(no_docs, cycled_weights(no_docs)).count() == 0
    assert identify_languages(no_docs, train(no_docs)).count() == 0
