import datetime as dt

import pytest

from tourlens import jobs
from tourlens.plans import visits as vs
from tourlens.plans import visits_sql as ref
from tourlens.sources.tables import SCHEMAS

from .conftest import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_booking_paths_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.booking_paths(spark, tables), tables, ref.BOOKING_PATHS_SQL)


def test_path_over_several_hours_with_ties(spark):
    def page(hour, minute, kind, product, referrer=None):  # invented visits of one session
        at = dt.datetime(2026, 9, 1, hour, minute)
        return 1, None, kind, product, referrer, at.date(), at

    rows = [page(9, 0, "home", None, None), page(9, 0, "home", None, "seo"), page(9, 0, "home", None, "wechat"),
            page(9, 5, "detail", 5), page(9, 5, "detail", 7), page(9, 5, "detail", 7), page(9, 5, "order", 7),
            page(11, 0, "detail", 5), page(12, 30, "order", 5), page(12, 30, "order", 5), page(12, 30, "detail", 9),
            page(12, 30, "pay", 5), page(13, 0, "order", 5), page(13, 0, "order", None), page(13, 1, "ORDER", 3)]
    got = {(r.vtime.hour, r.productid): tuple(r)[3:] for r in
           vs.booking_paths(spark.createDataFrame(rows, SCHEMAS["page_visits"])).collect()}
    assert got == {(9, 7): (None, 0, 0, 0, "seo"), (12, 5): (5, 3, 2, 1, "seo"), (13, 5): (9, 4, 3, 0, "seo")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_channel_attribution_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.channel_attribution(spark, tables), tables, ref.CHANNEL_ATTRIBUTION_SQL)


def test_channels_of_a_journey(spark):
    def page(session, uid, day, hour, referrer, kind="home", product=None):  # invented visits
        at = dt.datetime(2026, 9, day, hour)
        return session, uid, kind, product, referrer, at.date(), at

    rows = [page(1, "a", 1, 9, "seo"), page(2, "a", 2, 9, "ad"), page(3, "a", 8, 8, "push"), page(4, "a", 8, 8, "list"),
            page(4, "a", 8, 9, "home", "pay", 5), page(4, "a", 8, 9, "home", "pay", 5), page(4, "a", 8, 9, "home", "pay", None),
            page(5, "", 8, 9, "seo"), page(5, None, 8, 9, "seo", "pay", 5),  # no visitor: left out
            page(6, "b", 8, 9, "wechat", "pay", 1)]
    got = {r.channel: tuple(r)[1:] for r in vs.channel_attribution(spark.createDataFrame(rows, SCHEMAS["page_visits"])).collect()}
    # Session 1 lies seven days back, and session 3 starts with the paying one, not before it.
    assert got == {"ad": (2, 0, 1.0), "unknown": (0, 2, 1.0), "wechat": (1, 1, 1.0)}
