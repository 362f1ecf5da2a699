"""The document pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from tourlens.llm.storage import numbered


def test_stages_keep_columns_and_clean_documents(spark, docs):
    now = docs.select("doc_id", "text", "lang", "source", "n_chars")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, now, ""), name)
        assert after.columns == now.columns
        ids[name] = {r["doc_id"] for r in after.select("doc_id").collect()}
        now = after
    assert set(range(40)) <= ids["language"] and not ids["language"] & {400, 401, 402, 409}
    assert set(range(40)) <= ids["near_duplicates"] and len(ids["near_duplicates"] & set(range(100, 108))) == 1
    assert ids["private_data"] == ids["near_duplicates"]
    assert corpus_pipeline.STAGES[-1][1](spark, now, "").where("length > 0").count() >= len(ids["mix"])


def test_rows_with_repeated_ids_and_clashing_columns(spark, texts):
    long, other = texts[100], texts[408]
    rows = [(3, long, "en", "a", 1, 0.5, "x"), (7, long, "en", "a", 1, 0.5, "x"), (7, other, None, "a", 1, 0.5, "y"),
            (None, texts[30], "en", "a", 1, None, None), (None, texts[31], "en", "a", 1, None, None), (9, "", "en", "a", 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string")
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.schema == docs.schema and {(r["doc_id"], r["lang_pred"]) for r in known.collect()} == {(3, "x"), (7, "x"), (7, "y"), (None, None)}
    kept = corpus_pipeline.one_of_each(spark, known, "").collect()
    assert sorted(r["text"] for r in kept) == sorted([long, other, texts[30], texts[31]])


def test_stages_on_an_empty_table(spark, no_docs):
    docs = no_docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert docs.count() == 0


def test_row_numbers_stay_the_same(spark):
    made = spark.range(1000).selectExpr("id", "id % 3 AS _metadata").repartition(4)
    for df in (made, corpus_pipeline.stored(made, "numbers")):
        rows = numbered(df, "row")
        first = {r["row"]: r["id"] for r in rows.select("row", "id").collect()}
        assert len(first) == 1000 and rows.columns == ["id", "_metadata", "row"]
    assert first == {r["row"]: r["id"] for r in rows.where("id > -1 AND _metadata >= 0").collect()}
