import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from tourlens import jobs
from tourlens.plans import feed as fd
from tourlens.plans import feed_sql as ref
from tourlens.session import new_location
from tourlens.sources.tables import Tables

from .conftest import assert_same, bag


def _parse(xml):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def _feed_rows(spark, folder):
    return Tables(spark, folder).product_feed.collect()


def test_titles_match_brute_force(spark, odd):
    want = []
    for r in _feed_rows(spark, odd):
        root = _parse(r.xml)
        titles = None if root is None else "".join("".join(t.itertext()) for t in root.iter("title"))
        want.append((r.productid, r.d, titles))
    assert bag(jobs.feed_title_text(spark, odd).collect()) == bag(want)


def test_itinerary_days_match_brute_force(spark, odd):
    want = []
    for r in _feed_rows(spark, odd):
        root = _parse(r.xml)
        if root is None:
            continue
        days = [d for it in root.iter("itinerary") for d in it.findall("day")]
        for i, d in enumerate(days, start=1):
            want.append((r.productid, r.d, i, d.get("n"), d.findtext("title"), d.findtext("desc")))
    assert bag(jobs.feed_itinerary_days(spark, odd).collect()) == bag(want)


def test_attribute_map_matches_brute_force(spark, odd):
    want = []
    for r in _feed_rows(spark, odd):
        root = _parse(r.xml)
        if root is None:
            want.append((r.productid, r.d, None))
            continue
        m = {}
        for a in root.iter("attr"):
            if a.get("name") is not None:
                m[a.get("name")] = a.text or ""
        want.append((r.productid, r.d, m))
    assert bag(jobs.feed_attribute_map(spark, odd).collect()) == bag(want)


def test_latest_version_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.feed_latest_version(spark, folder), folder, ref.FEED_LATEST_VERSION_SQL)


def test_latest_version_is_order_independent(spark, odd):
    feed = Tables(spark, odd).product_feed
    parts = [feed.where(f"hash(xml) % 3 = {i}") for i in (-2, -1, 0, 1, 2)]
    for name, order in (("f", parts), ("b", parts[::-1])):
        path = new_location(spark, name)
        for part in order:
            merged = fd.merge_latest_versions(spark, part, path)
        assert bag(merged.collect()) == bag(jobs.feed_latest_version(spark, odd).collect())


def test_later_arrivals_of_a_merged_month_appear(spark):
    rows = lambda *r: spark.createDataFrame([(i, dt.date(2026, 9, day), xml) for i, day, xml in r], fd.LATEST_SCHEMA)
    path = new_location(spark, "feed")
    fd.merge_latest_versions(spark, rows((1, 5, "old"), (2, 9, "kept")), path)
    merged = fd.merge_latest_versions(spark, rows((1, 6, "new"), (2, 8, "late"), (3, 5, "first")), path)
    assert {r.productid: r.xml for r in merged.collect()} == {1: "new", 2: "kept", 3: "first"}


# Invented documents: (xml, titles, attributes, number of days); None for one that is not well-formed.
DOCUMENTS = [
    ("<product><title>a</title></product>trailing", None, None, 0),
    ("<product><title>a</title></product><product/>", None, None, 0),
    ("<product><title>a</title></product><more/>", None, None, 0),
    ("<product><title>a</title>", None, None, 0),
    ("<product><title>c<![CDATA[<x>]]>d</title></product>", "c<x>d", {}, 0),
    ("<?xml version='1.0'?><product><title>a &amp; b</title><attrs><attr name='v'>  </attr><attr name='w'/></attrs></product>\n",
     "a & b", {"v": "  ", "w": ""}, 0),
    ("<product><title>t</title><itinerary><day n='1'><title>x</title></day></itinerary>"
     "<itinerary><day n='2'><title>y</title></day></itinerary></product>", "txy", {}, 2),
    ("<product><!-- <![CDATA[ --><title>a<![CDATA[&]]> b<![CDATA[ ]]></title></product>", "a& b ", {}, 0),
    ("<product/>", "", {}, 0),
    ("<product><title>A</title><itinerary><day n='1'/></itinerary><title>P</title></product>", "AP", {}, 1),
    ("<product><info><title>deep <b>er</b></title></info></product>", "deep er", {}, 0),
    ("<!DOCTYPE product><product><title>a</title><attrs><attr name='v'>1</attr></attrs></product>", "a", {"v": "1"}, 0),
    ("<?xml version='1.0'?>\n<!-- > --><!DOCTYPE product SYSTEM \"a>b.dtd\" [<!ELEMENT product ANY>]>\n"
     "<product><itinerary><day n='1'><title>x</title></day></itinerary></product>", "x", {}, 1),
    ("<!DOCTYPE product [<!ENTITY e 'x'>]><product><title>&e;</title></product>", None, None, 0),
    ("<product><title>a</title><!DOCTYPE product></product>", None, None, 0),
]


def test_documents_beyond_the_usual_form(spark):
    feed = spark.createDataFrame([(i, dt.date(2026, 9, 1), d[0]) for i, d in enumerate(DOCUMENTS)], fd.LATEST_SCHEMA)
    titles = {r.productid: r.titles for r in fd.title_text(feed).collect()}
    attrs = {r.productid: r.attrs for r in fd.attribute_map(feed).collect()}
    days = [r.productid for r in fd.itinerary_days(feed).collect()]
    for i, (xml, title, attributes, n) in enumerate(DOCUMENTS):
        assert (titles[i], attrs[i], days.count(i)) == (title, attributes, n), xml


def _price(xml):
    root = _parse(xml) if xml is not None else None
    found = [] if root is None else root.findall(".//attr[@name='price']")
    text = "".join(found[-1].itertext()) if found else ""
    return int(text) if re.fullmatch("[0-9]{1,9}", text) else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_change_effect_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    prices = defaultdict(dict)
    for r in _feed_rows(spark, tables):
        if (price := _price(r.xml)) is not None:
            prices[r.productid][r.d] = max(price, prices[r.productid].get(r.d, 0))
    t, views, orders = Tables(spark, tables), Counter(), defaultdict(set)
    for r in t.product_views.where("uid != ''").groupBy("productid", "d").count().collect():
        views[r.productid, r.d] = r["count"]
    for r in t.order_detail.where("d = DATE'2026-09-30' AND orderstatus = '已成交'").collect():
        orders[r.pkg, r.orderdate].add(r.orderid)
    want = []
    for product, versions in prices.items():
        versions = sorted(versions.items())
        for (_, old), (d, new) in zip(versions, versions[1:]):
            if old != new and dt.date(2026, 7, 8) <= d <= dt.date(2026, 9, 23):
                weeks = [[d + dt.timedelta(days=n) for n in range(a, a + 7)] for a in (-7, 0)]
                want.append((product, d, old, new, *[sum(views[product, x] for x in w) for w in weeks],
                             *[len(set().union(*[orders[str(product), x] for x in w])) for w in weeks]))
    assert bag(jobs.price_change_effect(spark, tables).collect()) == bag(want) and want
