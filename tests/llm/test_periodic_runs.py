"""Runs of repeated words against a search of every period, on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tourlens.llm.periodic_runs import collapse_runs, find_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_period(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up(rng: np.random.Generator) -> list[str]:
    parts = []
    for _ in range(rng.integers(0, 7)):
        unit = [f"w{x}" for x in rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, 30))]
        parts += (unit * 12)[:rng.integers(1, 12 * len(unit) + 1)]
    return parts


@pytest.fixture(scope="module")
def repetitive(texts) -> dict[int, str | None]:
    rng = np.random.default_rng(7)
    out = {i: " ".join(made_up(rng)) for i in range(150)}
    nested = ["a"] * 30 + ["b"]
    out |= {200: " ".join(nested * 5), 201: "x " * 5000, 202: "\n".join(["p", "q"] * 40 + ["q", "p"] * 40), 203: out[5], 204: out[5]}
    return out | {1000 + i: t for i, t in texts.items()}


def test_collapsed_texts_match_a_search_of_every_period(spark, repetitive):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in repetitive.items()], "doc_id long, text string, start int, runs string")
    got = {r["doc_id"]: (r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()}
    assert got.keys() == repetitive.keys()
    for i, text in repetitive.items():
        words = WORDS.findall(text or "")
        runs = runs_by_period(words) if len(words) < 6000 else []
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i] == (" ".join(w for k, w in enumerate(words) if k not in gone), runs), i
    assert sum(len(runs) for _, runs in got.values()) > 100


def test_runs_stop_at_the_end_of_a_text():
    words = np.array([5, 9] * 30, np.uint64)
    text = np.repeat([1, 2], [36, 24])
    assert find_runs(words, text, 24, 3).tolist() == [[0, 36, 2], [36, 60, 2]]
    assert not len(find_runs(words[:0], text[:0], 24, 3)) and not len(find_runs(words[:1], text[:1], 24, 3))


def test_empty_table_repeated_rows_and_null_ids(spark, no_docs):
    assert collapse_runs(no_docs).count() == 0
    twice = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30)], "doc_id long, text string")
    assert [tuple(r)[:2] for r in collapse_runs(twice).collect()] == [(None, "a")] * 2
