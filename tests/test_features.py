import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tourlens import jobs
from tourlens.plans import backtest as bt
from tourlens.plans import features as ft
from tourlens.plans import features_sql as ref
from tourlens.sources.tables import Tables

from .conftest import assert_same, bag


def jvm_tokens(s):
    """Brute-force model of the JVM's s.trim().split("\\s*,\\s*")."""
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    t = s[i:j]
    if t == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*", t)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_stats_match_brute_force(spark, odd):
    rows = jobs.tag_token_stats(spark, odd).collect()
    from tourlens.sources.tables import Tables
    src = Tables(spark, odd).user_tags.collect()
    want = []
    for r in src:
        toks = jvm_tokens(r.value)
        want.append((r.key, r.d, None if toks is None else len(toks), toks[0] if toks else None))
    assert bag(rows) == bag(want)


def test_token_edge_cases(spark):
    # Made-up tag lists covering separators, blanks and control characters.
    values = ["1,,2", "", " , ,", "\t1 , 2 ,\n", ",1", "a", None, "1,2,,", "  \t\n "]
    df = spark.createDataFrame([("k", v) for v in values], "key string, value string").selectExpr(
        "key", "value", "date'2026-09-30' AS d")
    got = [(r.n_tokens, r.first_token) for r in ft.token_stats(df).collect()]
    want = []
    for v in values:
        toks = jvm_tokens(v)
        want.append((None if toks is None else len(toks), toks[0] if toks else None))
    assert got == want


def test_multi_hot_inline_sample(spark):
    # Made-up keys and tag lists, including unknown codes, an empty list and NULL.
    df = spark.createDataFrame([("1", "1, 2, 3"), ("2", "1, 3"), ("3", "")], "key string, value string")
    df = df.selectExpr("key", "value", "date'2016-12-22' AS d")
    rows = ft.multi_hot(df, "value", ["1", "2", "3"]).orderBy("key").collect()
    assert [tuple(r)[1:4] for r in rows] == [(1, 1, 1), (1, 0, 1), (0, 0, 0)]
    unknown = spark.createDataFrame([("1", "3, 4, 6, 8"), ("2", "2, 0"), ("3", "7"), ("4", None)],
                                    "key string, value string").selectExpr("key", "value", "date'2016-12-22' AS d")
    rows = ft.multi_hot(unknown, "value", ["1", "2", "3"]).orderBy("key").collect()
    assert [tuple(r)[1:4] for r in rows] == [(0, 0, 1), (0, 1, 0), (0, 0, 0), (0, 0, 0)]


def test_assembled_features_keep_every_sample(spark, odd):
    from tourlens.sources.tables import Tables
    samples = Tables(spark, odd).booking_samples
    feats = jobs.assemble_user_features(spark, odd)
    assert feats.count() == samples.count()
    assert feats.select("key").distinct().count() == samples.count()
    tag_cols = [c for c in feats.columns if c.startswith("tag_")]
    assert len(tag_cols) == 64
    assert feats.where(" OR ".join(f"{c} IS NULL" for c in tag_cols)).count() == 0


def test_booking_model_scores_held_out_samples(spark, odd):
    scored = jobs.booking_model_train(spark, odd).collect()
    from tourlens.sources.tables import Tables
    held = [r for r in Tables(spark, odd).booking_samples.collect() if r.key[-1] in "01"]
    assert sorted(r.key for r in scored) == sorted(r.key for r in held)
    assert all(0.0 <= r.score <= 1.0 for r in scored)


def test_embedding_concat_matches_sql(spark, sf001):
    assert_same(jobs.embedding_label_concat(spark, sf001), sf001, ref.EMBEDDING_LABEL_CONCAT_SQL)


def test_token_stats_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(jobs.tag_token_stats(spark, folder), folder, ref.TAG_TOKEN_STATS_SQL)


def test_user_tag_multi_hot_matches_brute_force(spark, odd):
    from tourlens.sources.tables import Tables
    t = Tables(spark, odd)
    vocab = [r.tag for r in t.tag_dictionary.collect()]
    got = jobs.user_tag_multi_hot(spark, odd)
    assert got.columns[0] == "key" and got.columns[-1] == "d" and len(got.columns) == len(vocab) + 2
    want = []
    cols = got.columns[1:-1]
    for r in t.user_tags.collect():
        toks = set(jvm_tokens(r.value) or [])
        want.append((r.key, *[1 if c[len("tag_"):] in toks else 0 for c in cols], r.d))
    assert bag(got.collect()) == bag(want)


def test_assemble_features_from_specs(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    # Made-up samples and feature tables: a renamed column, an expression, a list, a missing key.
    day = dt.date(2026, 9, 30)
    other = dt.date(2026, 9, 29)
    samples = spark.createDataFrame([("u1", day, 1), ("u2", day, 0), ("u3", day, 0)], "key string, d date, label int")
    profile = spark.createDataFrame([("u1", "金卡", day), ("u2", None, day), ("u1", "钻石", other)],
                                    "key string, grade string, d date")
    spend = spark.createDataFrame([("u1", 10.0, day), ("u1", 30.0, day)], "key string, amount double, d date")
    tags = spark.createDataFrame([("u1", "a, b", day), ("u1", "c", day), ("u2", "", day), ("u3", "a", other)],
                                 "key string, value string, d date")
    out = ft.assemble_features(
        samples,
        single=[ft.SingleValues(profile, {"member_grade": "grade"}),
                ft.SingleValues(spend, {"top_spend": F.col("amount") * 2})],
        multi=[ft.MultiValues(tags, "value", ("a", "b", "c"), "t_")])
    assert out.columns == ["key", "d", "label", "member_grade", "top_spend", "t_a", "t_b", "t_c"]
    got = {r.key: tuple(r)[3:] for r in out.collect()}
    assert got == {"u1": ("金卡", 60.0, 1, 1, 1), "u2": (None, None, 0, 0, 0), "u3": (None, None, 0, 0, 0)}


def test_assembled_features_match_brute_force(spark, odd):
    t = Tables(spark, odd)
    vocab = sorted((r.tag for r in t.tag_dictionary.collect()), key=int)
    profile, flags, tags = {}, {}, {}
    for r in t.user_profile.collect():
        profile[(r.key, r.d)] = (r.grade, r.age_band, r.city)
    for r in t.agent_flags.collect():
        flags[(r.key, r.d)] = max(flags.get((r.key, r.d), 0), 1 if r.value == "1" else 0)
    for r in t.user_tags.collect():
        tags.setdefault((r.key, r.d), set()).update(jvm_tokens(r.value) or [])
    want = []
    for s in t.booking_samples.collect():
        k = (s.key, s.d)
        toks = tags.get(k, set())
        want.append((s.key, s.d, s.label, *profile.get(k, (None, None, None)), flags.get(k),
                     *[1 if v in toks else 0 for v in vocab]))
    got = jobs.assemble_user_features(spark, odd)
    assert [c[len("tag_"):] for c in got.columns if c.startswith("tag_")] == vocab
    assert bag(got.collect()) == bag(want)


def test_booking_model_held_out_auc(spark):
    import os

    rows = jobs.booking_model_train(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").collect()
    pos = [r.score for r in rows if r.label == 1]
    neg = [r.score for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert len(rows) > 500 and auc >= 0.62


def test_token_rows_equal_multi_hot(spark, odd):
    t = Tables(spark, odd)
    vocab = ft.vocabulary(t.tag_dictionary, "tag")
    long_form = {(r.key, r.d, r.token) for r in ft.token_rows(t.user_tags).collect() if r.token in set(vocab)}
    wide = ft.multi_hot_per_key(t.user_tags, "value", vocab, "tag_", ["key", "d"]).collect()
    from_wide = {(r.key, r.d, v) for r in wide for v in vocab if r[f"tag_{v}"] == 1}
    assert long_form == from_wide


def test_forecast_samples_know_only_the_past(spark, sf001):
    t = Tables(spark, sf001)
    days = [dt.date(2026, 8, 19), dt.date(2026, 9, 2)]
    build = lambda views, orders: bag(bt.labelled_samples(views, orders, t.product_daily, days, "2026-10-01").drop("label").collect())
    past = build(t.product_views.where("d <= '2026-09-02'"),
                 t.order_detail.where("orderdate <= '2026-09-02'").withColumn("orderstatus", F.lit(None).cast("string")))
    assert past == build(t.product_views, t.order_detail)


def test_forecast_labels_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        t = Tables(spark, folder)
        samples = bt.labelled_samples(t.product_views, t.order_detail, t.product_daily, jobs.BACKTEST_DAYS, "2026-10-01")
        assert_same(samples.select("uid", "d", "label"), folder, ref.FORECAST_LABELS_SQL)


def test_forecast_ranks_later_buyers_first(spark):
    rows = jobs.booking_model_backtest(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    assert len(rows) > 5000 and all(0 <= r.score <= 1 for r in rows)
    ranked = sorted(rows, key=lambda r: r.score)
    positions = [i for i, r in enumerate(ranked, start=1) if r.label == 1]
    n = len(positions)
    assert (sum(positions) - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.72
