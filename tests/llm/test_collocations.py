"""Phrases against plain counts of every phrase, on made-up texts."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from tourlens.llm.collocations import collocations, frequent_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple[str | None, str | None]], least: int, longest: int, top: int) -> set[tuple]:
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and b >= found[q[i:j]]}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    rng = np.random.default_rng(3)
    out: list[tuple[str | None, str | None]] = [("en", None), (None, ""), ("en", " .,; "), ("und", "New York, new\tYORK")]
    for i in range(400):
        words = [["of", "the", "a", "New  York", "\u00c9t\u00e9 \u5b57", "x.", "in\tspite of the", "z" * 50 + "!"][j]
                 for j in np.minimum(rng.geometric(0.3, rng.integers(1, 60)) - 1, 7)]
        out.append(([None, "en", "en", "fr"][i % 4], " ".join(words)))
    return out


@pytest.mark.parametrize("least,longest,top,shards", [(100, 5, 2000, 3), (5, 5, 7, 2), (1, 3, 50, 1), (40, 2, 2000, 4)])
def test_phrases_match_plain_counts(spark, rows, least, longest, top, shards):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, shard string")
    got = [tuple(r) for r in collocations(docs.repartition(3), least, longest, top, shards).collect()]
    want = plain(rows, least, longest, top)
    assert len(got) == len(want) and set(got) == want and want


def test_phrases_that_share_cells_are_counted_in_every_shard(spark):
    # Made-up texts: common words are frequent after the first scan, those of the phrases after the third.
    common = " ".join(f"w{i}" for i in range(40))
    rows = [("en", "; ".join([common.replace(" ", ", ")] * 3 + [f"a{i} b{i} c{i} d{i}" for i in range(40)])) for _ in range(30)]
    counts = collections.Counter()
    for _, text in rows:
        for piece in re.split("[,;] ", text):
            words = piece.split()
            counts.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found, _ = frequent_phrases(docs, 25, 4, 3, cell_bits=6)
    assert {r["phrase"]: r["n"] for r in found.collect()} == {p: n for p, n in counts.items() if n >= 25}


def test_empty_table(no_docs):
    assert collocations(no_docs).count() == 0
