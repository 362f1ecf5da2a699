"""Pseudonyms, conversations, web archives and vectors on made-up rows."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from tourlens.llm.conversations import render_conversations
from tourlens.llm.neighbours import nearest_neighbours
from tourlens.llm.pseudonyms import pseudonymize
from tourlens.llm.storage import stored
from tourlens.llm.vector_duplicates import NUMBERS, _cells, exact_search, neighbour_graph, range_search, vector_duplicates
from tourlens.llm.web_archive import read_records, write_archive
from tourlens.session import new_location

# Invented personal data: no value belongs to anyone.
PRIVATE = {
    "ann.lee7@mail.example.com": r"[a-z]{3}\.[a-z]{3}\d@mail\.example\.com",
    "+1 (988) 555-2485": r"\+1 \(9\d\d\) \d{3}-\d{4}",
    "4337166598464399": r"4\d{15}",
    "4337-1665-9846-4399": r"4\d{3}-\d{4}-\d{4}-\d{4}",
    "118.65.158.3": r"\d+\.\d+\.\d+\.\d+",
    "1990-02-28": r"\d{4}-\d\d-\d\d",
    "123-45-6789": r"1\d\d-\d\d-\d{4}",
    "password=7602ad27cf5550de1c": r"password=[0-9a-f]{18}",
}


def replaced(spark, texts, key="k"):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r["text"], r["n_replaced"]) for r in pseudonymize(rows, key).orderBy("doc_id").collect()]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    got = replaced(spark, [f"é {v} x {v}, end" for v in PRIVATE] + [f"again {v}" for v in PRIVATE])
    for (value, form), (text, n), (again, _) in zip(PRIVATE.items(), got, got[len(PRIVATE):]):
        found = re.fullmatch(f"é ({form}) x ({form}), end", text)
        assert found and n == 2 and found[1] == found[2] != value
        assert again == f"again {found[1]}"
    card = [int(c) for c in re.search(r"4\d{15}", got[2][0])[0]]
    assert (sum(card[1::2]) + sum(sum(divmod(2 * c, 10)) for c in card[::2])) % 10 == 0
    assert replaced(spark, ["118.65.158.3"], "other") != replaced(spark, ["118.65.158.3"])


@pytest.mark.parametrize("value, form", {
    "+1 (017) 555-7713": r"\+1 \(0\d\d\) \d{3}-\d{4}", "(212) 555-0142": r"\(2\d\d\) \d{3}-\d{4}",
    "112-555-0142": r"1\d\d-\d{3}-\d{4}", "1-800-555-0142": r"1-8\d\d-\d{3}-\d{4}", "2125550142": r"2\d{9}"}.items())
def test_phone_numbers_with_any_area_code_and_without_country_code(spark, value, form):
    # Invented numbers.
    (text, n), = replaced(spark, [f"call {value}."])
    assert re.fullmatch(f"call {form}\\.", text) and n == 1 and value not in text


def test_addresses_before_a_full_stop(spark):
    # Invented addresses; the last has more labels than a host name can.
    got = replaced(spark, ["write to ann@mail.example.com.", "ann@mail.example.com.2 of them", "bo@" + "a." * 50_000 + "com."])
    assert re.fullmatch(r"write to [a-z]{3}@mail\.example\.com\.", got[0][0]) and "ann" not in got[0][0] + got[1][0]
    assert [n for _, n in got] == [1, 1, 0]


def test_pseudonyms_are_distinct(spark):
    addresses = [f"10.0.{i}.{j}" for i in range(8) for j in range(50)]
    dates = [f"20{i:02}-{j:02}-01" for i in range(30) for j in range(1, 13)]
    assert len({t for t, _ in replaced(spark, addresses)}) == len(addresses)
    assert len({t for t, _ in replaced(spark, dates)}) == len(dates)


def test_names_that_begin_alike_have_unrelated_pseudonyms(spark):
    names = [f"annabel{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]  # invented addresses
    got = [t.split("@")[0] for t, _ in replaced(spark, [f"{n}@mail.example.com" for n in names])]
    assert len(set(got)) == len(names) and all(re.fullmatch("[a-z]{9}", n) for n in got)
    assert len({n[:4] for n in got}) > 90 and len({n[0] for n in got}) > 15


def test_other_text_stays_as_it_is(spark):
    plain = [None, "", "no data", "4337166598464398", "1.2.3.4.5", "300.1.1.1", "1990-02-31", "a@b", "12:30 = 7",
             "x" * 100_000 + " 1", "1 2"]
    assert replaced(spark, plain) == [(t, 0) for t in plain]


def test_only_the_longest_snapshots_are_rendered(spark):
    # An invented log: conversation 2 continues 1, 3 repeats 2, and 4 takes another turn.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
            (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"), (2, 2, "user", "bye"),
            (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
            (4, 0, "user", "hi"), (4, 1, "assistant", "what?"), (5, None, None, None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 n", "2 last")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in render_conversations(turns).collect()}
    assert got == {2: (3, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n"),
                   4: (2, "<|user|>\nhi\n<|assistant|>\nwhat?\n"), 5: (1, "<|unknown|>\n\n")}
    assert render_conversations(turns.where("false")).count() == 0


def test_archive_round_trip(spark):
    long, short = "é" * 60, "e" * 99
    pages = {1: long, 2: short, 3: long, 4: short, 5: None, 6: "", 7: "\r\n\r\nWARC/1.1\r\n" * 50, 8: long + " "}
    rows = [(i, None if i == 2 else f"https://example.com/a b\n{i}", h) for i, h in pages.items()]
    folder = new_location(spark, "archive")
    index = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in read_records(index, folder).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 1) if i == 3 else ("response", None))
        assert got[i]["html"] == (None if i == 3 else payload)
    some = read_records(index.where("page_id in (4, 7)"), folder, payload=False).collect()
    assert {r["page_id"] for r in some} == {4, 7}


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of noisy copies, equal vectors, and vectors that take no part."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    data = [base[i % 60] + (i >= 60) * rng.normal(size=16) * 0.08 for i in range(400)] + [base[0]] * 50
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, data[0].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), rows


def test_neighbours_match_brute_force(vectors):
    df, rows = vectors
    ids = np.array([r[0] for r in rows if r[0] < 1000 or r[0] == 2000])
    data = np.array([r[1] for r in rows if r[0] in set(ids)])
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in ids[ids % 20 == 0]:
        far = np.sqrt(((data - data[ids == q]) ** 2).sum(1))
        want = [i for i in np.lexsort((ids, far)) if ids[i] != q][:10]
        assert [s for _, s in got[q]] == sorted(s for _, s in got[q]) and len(got[q]) == 10
        assert all(s == far[ids == i][0] for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(ids[want]))
    assert hits >= 0.9 * 10 * len(got) and len(got) == (ids % 20 == 0).sum()


@pytest.mark.parametrize("rows, copies", [(2, 0), (11, 0), (33, 0), (300, 5), (1100, 9)])
def test_small_tables_give_all_neighbours(spark, rows, copies):
    data = np.random.default_rng(rows).normal(size=(rows, 16))
    data[1:copies] = data[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()
    far = np.sqrt(((data - data[0]) ** 2).sum(1))
    want = [i for i in np.lexsort((np.arange(rows), far)) if i][:10]
    assert len(got) == len(want) and (rows > 1000 or [r["vec_id"] for r in got] == want)


def test_neighbours_in_a_large_forest(spark):
    """Vectors without any structure, the hardest case for hash strings."""
    data = np.random.default_rng(6).normal(size=(6000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).collect()}
    want = {(q, i) for q in range(0, 6000, 100) for i in np.argsort(((data - data[q]) ** 2).sum(1))[1:11].tolist()}
    assert len(got) == len(want) == 600 and len(got & want) >= 0.9 * len(want)


def test_vector_links_match_all_pairs(vectors):
    df, rows = vectors
    live = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in live]) / np.linalg.norm([r[1] for r in live], axis=1, keepdims=True)
    label = np.array([r[2] for r in live])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(live))
    for _ in live:
        root = np.where(linked, root, len(live)).min(1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates(df).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(live))}
    assert got == want | {r[0]: (0, r[0], True) for r in rows if r[0] >= 1000}
    assert vector_duplicates(df.where("false")).count() == 0


def test_links_of_a_large_label_match_all_pairs(spark, monkeypatch):
    """A label cut into many shards and parts, without any clusters that would keep near vectors together."""
    for name, value in {"SHARD": 200, "PART": 300, "CLUSTER": 50, "NUMBERS": 50_000}.items():
        monkeypatch.setattr(f"tourlens.llm.vector_duplicates.{name}", value)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1000, 64))
    data = np.concatenate([base, base + 0.36 * rng.normal(size=base.shape)])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates(df).collect()}
    assert got == {i: (n, i % 1000 if n else i) for i, n in enumerate(links)} and 500 < links.sum() < 2000


def test_graph_search_compares_few_numbers_at_a_time():
    """Equal vectors, and vectors that differ in length only, are found like others."""
    rng = np.random.default_rng(4)
    data = np.repeat(rng.normal(size=(240, 64)), 5, axis=0) + 0.1 * rng.normal(size=(1200, 64))
    data[100:140] = data[100] * rng.integers(1, 4, (40, 1))
    unit, asked = data / np.linalg.norm(data, axis=1, keepdims=True), np.arange(0, 1200, 3)
    tracemalloc.start()
    graph = neighbour_graph(unit)
    found = np.concatenate(list(range_search(unit, graph, 0.93, asked)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = np.concatenate(list(exact_search(unit, 0.93, asked)))
    assert sorted(map(tuple, found.tolist())) == sorted(map(tuple, want.tolist())) and len(want) > 1200
    assert most < 8 * NUMBERS / 2


def test_vectors_are_not_shuffled_to_join_a_few_counts(vectors):
    rows = vectors[0].where("vec_id < 1000").selectExpr("vec_id id", "1L copies", "embedding vector", "label")
    plan = _cells(stored(rows, "vectors"), 0.93)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
