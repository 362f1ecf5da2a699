"""Column functions and group operators on small inline samples."""

import datetime as dt

from pyspark.sql import functions as F

from tourlens.functions.dates import analysis_windows, days_between, elapsed_units, shift_day, window_bounds
from tourlens.functions.levels import decode_level, indicator_below
from tourlens.functions.text import drop_right
from tourlens.functions.xml import entries_to_map, xml_text
from tourlens.plans.features import concat_vectors


def test_day_shift_and_differences(spark):
    df = spark.createDataFrame([("2016-03-12",), ("2016-02-30",), (None,)], "s string")
    got = [r[0] for r in df.select(shift_day(F.col("s"), -1)).collect()]
    assert got == ["2016-03-11", None, None]
    r = spark.range(1).select(days_between(F.lit(dt.date(2017, 3, 1)), F.lit(dt.date(2017, 2, 19)))).first()
    assert r[0] == 10


def test_elapsed_units(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 7, 5), dt.datetime(2013, 7, 6)),
                                (dt.datetime(2013, 7, 5, 0, 0, 0, 900), dt.datetime(2013, 7, 5, 0, 0, 0, 1100))],
                               "a timestamp_ntz, b timestamp_ntz")
    units = elapsed_units(F.col("a"), F.col("b"))
    rows = df.select(*(c.alias(n) for n, c in units.items())).collect()
    assert tuple(rows[0]) == (86_400_000, 86_400, 1_440, 24, 1)
    assert tuple(rows[1]) == (0, 0, 0, 0, 0)


def test_windows_match_plain_dates(spark):
    t = dt.date(2017, 3, 2)
    row = spark.range(1).select(*analysis_windows(F.lit(t), 10, 7)).first().asDict()
    assert row == window_bounds(t, 10, 7)
    assert row["order_start"] == dt.date(2017, 2, 19) and row["view_start"] == dt.date(2017, 2, 13)
    assert row["product_start"] == dt.date(2017, 2, 14) and row["snapshot"] == dt.date(2017, 3, 1)


def test_level_grades(spark):
    codes = ["0", "1", "64", "2", "4", "8", "16", "32", "3", " 2", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(decode_level(F.col("c"))).collect()]
    assert got == [0, 0, 2, 3, 4, 5, 6, 7, None, None, None]
    low = [r[0] for r in df.select(indicator_below(decode_level(F.col("c")), 4)).collect()]
    assert low == [1, 1, 1, 1, 0, 0, 0, 0, None, None, None]


def test_drop_right(spark):
    df = spark.createDataFrame([("abc!",)], "s string")
    assert df.select(drop_right(F.col("s"), 2)).first()[0] == "ab"


def test_xml_text_of_nested_titles(spark):
    # A made-up feed document (a channel title and a nested item title) and a truncated copy.
    rss = "<rss><channel><title>News</title><item><title>First &amp; last</title></item></channel></rss>"
    df = spark.createDataFrame([(rss,), ("<rss><channel><title>cut",)], "x string")
    got = [r[0] for r in df.select(xml_text(F.col("x"), "title", "rss")).collect()]
    assert got == ["NewsFirst & last", None]


def test_entries_to_map_keeps_last_duplicate(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", None), ("a", "2"), (None, "x")],)],
                               "e array<struct<k: string, v: string>>")
    assert df.select(entries_to_map(F.col("e"), "k", "v")).first()[0] == {"b": "", "a": "2"}
