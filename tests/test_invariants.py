"""Invariants that hold between the reports, checked on the tables with nulls and repeats."""

from pyspark.sql import functions as F

from tourlens import jobs


def test_funnel_and_view_counts_nest(spark, odd):
    funnel = jobs.daily_order_funnel(spark, odd)
    assert funnel.where("clean > segment OR segment > completed").count() == 0
    counts = jobs.daily_view_counts(spark, odd)
    assert counts.where("views_segment > views_identified OR views_identified > views_total").count() == 0
    summary = jobs.preference_summary(spark, odd).first()
    assert summary.views_identified <= summary.views_total
    assert summary.share_orders <= summary.total_orders and summary.top_orders <= summary.total_orders


def test_per_user_counts_sum_to_rows(spark, odd):
    clean = jobs.clean_orders(spark, odd)
    per_user = jobs.clean_orders_per_user(spark, odd)
    assert per_user.agg(F.sum("orders")).first()[0] == clean.count()
    assert per_user.count() == clean.select("uid").distinct().count()
    repeat = jobs.repeat_clean_buyers(spark, odd)
    assert repeat.where("orders < 2 OR uid IS NULL").count() == 0


def test_five_alternatives_per_clean_order(spark, odd):
    assert jobs.pattern_alternatives_not_bought(spark, odd).count() == 5 * jobs.clean_orders(spark, odd).count()


def test_ties_order(spark, odd):
    r = jobs.top_level_tie_ratio(spark, odd).first()
    assert r.tied_users <= r.matched_users <= r.matched_rows
    assert r.tied_rows <= r.matched_rows


def test_lag_histogram_sums_to_distribution(spark, odd):
    lags = jobs.view_order_lag_histogram(spark, odd)
    dist = jobs.preference_view_distribution(spark, odd)
    assert lags.agg(F.sum("views")).first()[0] == dist.agg(F.sum("views")).first()[0]
    assert lags.where("lag < 0 OR lag > 6").count() == 0


def test_profile_columns_sum_to_total(spark, odd):
    prof = jobs.preference_profile(spark, odd)
    total = sum((F.col(f"views_{i}") for i in range(2, 7)), F.col("views_1"))
    assert prof.where(total != F.col("total_views")).count() == 0
    pivot = jobs.user_pattern_view_pivot(spark, odd)
    assert pivot.where(total != F.col("total_views")).count() == 0


def test_one_row_per_key(spark, odd):
    for job, keys in [(jobs.order_current_state, ["orderid"]), (jobs.feed_latest_version, ["productid"]),
                      (jobs.ingest_product_snapshot, ["productid"]), (jobs.top_product_per_day, ["d"]),
                      (jobs.user_top_patterns, ["uid", "pattern"]), (jobs.product_attribute_history,
                                                                      ["productid", "valid_from"])]:
        df = job(spark, odd)
        assert df.count() == df.select(*keys).distinct().count(), job.__name__


def test_conversion_is_orders_over_views(spark, odd):
    conv = jobs.product_conversion_daily(spark, odd)
    assert conv.where("views + orders <= 0").count() == 0
    assert conv.where("views = 0 AND conversion IS NOT NULL").count() == 0
    assert conv.where("views > 0 AND abs(conversion - orders / views) > 1e-12").count() == 0


class _Shuffled:
    """The raw tables, each hash-partitioned into seven parts on a column unrelated to the keys."""

    def __init__(self, tables):
        self._tables = tables

    def __getattr__(self, name):
        df = getattr(self._tables, name)
        return df.repartition(7, F.xxhash64(*df.columns))


def test_repartitioned_input_changes_nothing(spark, odd):
    from tourlens.config import RUN_DATE
    from tourlens.plans import cleansing, features, orders, preference, views
    from tourlens.sources.tables import Tables

    from .conftest import bag

    a = Tables(spark, odd)
    b = _Shuffled(a)
    pairs = [
        (preference.preference_summary(spark, a, [RUN_DATE]), preference.preference_summary(spark, b, [RUN_DATE])),
        (cleansing.clean_orders(spark, a), cleansing.clean_orders(spark, b)),
        (views.user_day_viewed_products(a.product_views), views.user_day_viewed_products(b.product_views)),
        (views.top_product_per_day(a.product_views), views.top_product_per_day(b.product_views)),
        (orders.user_order_dates(a.order_detail, "2026-09-30"), orders.user_order_dates(b.order_detail, "2026-09-30")),
        (features.concat_vectors(a.embeddings, "label", "embedding", "vec_id"),
         features.concat_vectors(b.embeddings, "label", "embedding", "vec_id")),
    ]
    for left, right in pairs:
        assert bag(left.collect()) == bag(right.collect())
