"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, label int"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: copies, near copies, shared passages, and texts that hold little or nothing."""
    rng = random.Random(4)
    base, passage = sentence(rng, 300), sentence(rng, 60)
    out: dict[int, str | None] = {i: sentence(rng, rng.randrange(1, 200)) for i in range(40)}
    out |= {100 + i: base for i in range(8)}
    for i in range(12):  # each copy differs from the one before, so the ends of the chain are far apart
        words = base.split()
        for k in range(3 * i):
            words[(7 * k) % 300] = f"x{k}"
        out[200 + i] = "\n".join(words[:150]) + "\t" + " ".join(words[150:])
    out |= {300 + i: f"{sentence(rng, 20 + i)} {passage}  {sentence(rng, 30)}" for i in range(6)}
    out |= {400: None, 401: "", 402: " \n\t ", 403: "one", 404: "One", 405: "one two", 406: "é ß 字 🙂  x", 407: "a " * 500,
            408: sentence(rng, 30_000, 10**9), 409: "12 345 !"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b", "c"][i % 4], len(t or ""), "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
