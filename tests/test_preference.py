import pytest

from tourlens import jobs
from tourlens.plans import preference_sql as ref

from .conftest import assert_same, bag, without_broadcast

CASES = [
    (jobs.preference_view_distribution, ref.PATTERN_DISTRIBUTION_SQL),
    (jobs.preference_profile, ref.PREFERENCE_PROFILE_SQL),
    (jobs.preference_summary, ref.PREFERENCE_SUMMARY_SQL),
    (jobs.level_view_distribution, ref.LEVEL_DISTRIBUTION_SQL),
    (jobs.top_level_tie_ratio, ref.TOP_LEVEL_TIE_RATIO_SQL),
    (jobs.clean_preference_summary, ref.CLEAN_PREFERENCE_SUMMARY_SQL),
    (jobs.category_preference_summary, ref.CATEGORY_PREFERENCE_SUMMARY_SQL),
    (jobs.preference_backfill, ref.PREFERENCE_BACKFILL_SQL),
    (jobs.preference_report_history, ref.PREFERENCE_REPORT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_backfill_row_equals_single_run(spark, sf001):
    back = {r.as_of: r for r in jobs.preference_backfill(spark, sf001).collect()}
    single = jobs.preference_summary(spark, sf001).collect()[0]
    assert len(back) == 4
    assert back[single.as_of] == single


def test_clean_metrics_use_fewer_or_equal_orders(spark, sf001):
    plain = jobs.preference_summary(spark, sf001).collect()[0]
    clean = jobs.clean_preference_summary(spark, sf001).collect()[0]
    assert clean.top_orders <= clean.total_orders and clean.share_orders <= clean.total_orders
    assert plain.views_identified <= plain.views_total


def test_run_without_snapshot_reports_zero_orders(spark, odd):
    from tourlens.plans import preference as pref
    from tourlens.sources.tables import Tables
    row = pref.preference_summary(spark, Tables(spark, odd), ["2027-03-01"]).collect()[0]
    assert row.total_orders == 0 and row.share_ratio is None and row.top_ratio is None


def test_shuffled_lookback_equals_broadcast(spark, odd):
    import dataclasses

    from tourlens.config import AnalysisParams
    from tourlens.plans import preference as pref
    from tourlens.sources.tables import Tables

    t = Tables(spark, odd)
    for attr, exclude in (("productpattern", True), ("productlevel", False)):
        params = dataclasses.replace(AnalysisParams(), attr=attr, exclude_bought=exclude)
        small = pref.view_distribution(spark, t, ["2026-10-01"], params).collect()
        large = without_broadcast(spark, lambda: pref.view_distribution(spark, t, ["2026-10-01"], params).collect())
        assert bag(small) == bag(large)
