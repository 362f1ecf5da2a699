"""Plan shape: native expressions only, no nested-loop joins, filters pushed into the scans."""

import pytest

from tourlens import jobs

READ_ONLY_JOBS = [
    jobs.preference_view_distribution, jobs.preference_profile, jobs.preference_summary,
    jobs.clean_preference_summary, jobs.preference_backfill, jobs.level_view_distribution,
    jobs.top_level_tie_ratio, jobs.view_order_lag_histogram, jobs.clean_orders,
    jobs.clean_orders_all_fraud_days, jobs.clean_orders_without_fraud_users, jobs.clean_orders_per_user,
    jobs.repeat_clean_buyers, jobs.order_exclusion_reasons, jobs.daily_order_funnel,
    jobs.pattern_alternatives_not_bought, jobs.daily_view_counts, jobs.agent_view_share_daily,
    jobs.distinct_viewers_per_product, jobs.distinct_viewers_per_product_approx,
    jobs.views_per_user_quantiles_approx, jobs.product_daily_view_stats, jobs.top_product_per_day,
    jobs.user_day_viewed_products, jobs.distinct_user_product_pairs, jobs.user_view_span, jobs.sorted_views,
    jobs.latest_views_top, jobs.user_pattern_view_pivot, jobs.user_top_patterns, jobs.level_grade_decode,
    jobs.product_low_grade_share, jobs.product_name_drop_right, jobs.product_conversion_daily,
    jobs.order_status_changes, jobs.order_late_arrivals, jobs.fraud_order_attribution, jobs.user_order_dates,
    jobs.feed_title_text, jobs.feed_itinerary_days, jobs.feed_attribute_map, jobs.tag_token_stats,
    jobs.assemble_user_features, jobs.embedding_label_concat,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_or_nested_loop(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_prunes_views_and_products(spark, sf001):
    plan = _formatted(jobs.preference_summary(spark, sf001))
    assert "GreaterThanOrEqual(d,2026-09-14), LessThanOrEqual(d,2026-09-29)" in plan
    assert "EqualTo(producttype,L)" in plan



def test_order_scan_prunes_snapshot_and_status(spark, sf001):
    from tourlens.config import AnalysisParams
    from tourlens.plans import preference as pref
    from tourlens.sources.tables import Tables

    t = Tables(spark, sf001)
    run = pref.Run(spark, ["2026-10-01"], AnalysisParams())
    plan = _formatted(pref.segment_orders(t.order_detail, t.product_daily, run))
    assert "EqualTo(orderstatus,已成交)" in plan and "EqualTo(d,2026-09-30)" in plan


def test_view_window_scan_reads_three_columns(spark, sf001):
    plan = _formatted(jobs.preference_view_distribution(spark, sf001))
    assert "ReadSchema: struct<uid:string,productid:bigint,d:date>" in plan


def test_view_window_is_not_shuffled_by_user(spark, sf001):
    plan = _plan(jobs.preference_view_distribution(spark, sf001))
    assert "BroadcastHashJoin [uid" in plan
    assert "Exchange hashpartitioning(uid" not in plan
