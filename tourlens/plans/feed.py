"""Supplier XML descriptions: titles, itinerary days, attribute maps, latest versions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.xml import entries_to_map, last_text, parse, text, xml_text
from ..sources.current_table import CurrentTable, keep_newest

PRODUCT_SCHEMA = ("STRUCT<itinerary: ARRAY<STRUCT<day: ARRAY<STRUCT<_n: STRING, title: STRING, desc: STRING>>>>, "
                  "attrs: ARRAY<STRUCT<attr: ARRAY<STRUCT<_name: STRING, _VALUE: STRING>>>>>")
# Elements whose text is data even where it is only white space.
TEXT_ELEMENTS = ("title", "desc", "attr")
LATEST_SCHEMA = "productid BIGINT, d DATE, xml STRING"


def _parsed(feed: DataFrame) -> DataFrame:
    """The feed with ``p``, the product element, which is NULL when the document is not well-formed."""
    return feed.select("productid", "d", parse(F.col("xml"), "product", PRODUCT_SCHEMA, TEXT_ELEMENTS).alias("p"))


def _days(p: Column) -> Column:
    """The day elements of every itinerary, in document order."""
    return F.flatten(F.transform(F.coalesce(p["itinerary"], F.array()), lambda i: F.coalesce(i["day"], F.array())))


def title_text(feed: DataFrame) -> DataFrame:
    """Per description: the text of every title at any depth, in document order."""
    return feed.select("productid", "d", xml_text(F.col("xml"), "title", "product").alias("titles"))


def itinerary_days(feed: DataFrame) -> DataFrame:
    """One row per itinerary day of each well-formed description, with its position."""
    days = _parsed(feed).where("p IS NOT NULL").select("productid", "d", F.posexplode(_days(F.col("p"))).alias("i", "day"))
    return days.select("productid", "d", (F.col("i") + 1).cast("int").alias("pos"),
                       F.col("day._n").alias("n"), text(F.col("day.title")).alias("title"),
                       text(F.col("day.desc")).alias("description"))


def attribute_map(feed: DataFrame) -> DataFrame:
    """Per description: attribute name to text; the last repeat wins; NULL when malformed."""
    p = F.col("p")
    entries = F.flatten(F.transform(F.coalesce(p["attrs"], F.array()), lambda a: F.coalesce(a["attr"], F.array())))
    return _parsed(feed).select("productid", "d", F.when(p.isNotNull(), entries_to_map(entries, "_name", "_VALUE")).alias("attrs"))


def price_versions(feed: DataFrame) -> DataFrame:
    """The usable prices: ``productid``, ``d`` and the highest ``price`` published that day.

    A description's price is the text of its last ``price`` attribute. It is usable when it
    is one to nine digits and nothing else. Only this number leaves the scan, not the XML.
    """
    text = last_text(F.col("xml"), "//attr[@name='price']", "product")
    usable = feed.select("productid", "d", text.alias("price")).where(F.col("price").rlike(r"\A[0-9]{1,9}\z"))
    return usable.groupBy("productid", "d").agg(F.max(F.col("price").cast("bigint")).alias("price"))


def newest_per_product(feed: DataFrame) -> DataFrame:
    """Per product, the description with the greatest day, then the greatest text."""
    best = F.max_by(F.struct("d", "xml"), F.struct("d", "xml"))
    return feed.groupBy("productid").agg(best.alias("r")).select("productid", "r.d", "r.xml")


def merge_latest_versions(spark: SparkSession, feed: DataFrame, path: str, arrival: str | None = None) -> DataFrame:
    """Upserts arriving descriptions into the current table at ``path``.

    The arrival is reduced to its newest row per product and merged by keeping the
    greater (d, xml), so an older version never replaces a newer one, the merge order
    does not matter, and merging rows again changes nothing. ``arrival`` names the
    batch for a run that may be resumed; without it every call merges.
    """
    table = CurrentTable(spark, path, LATEST_SCHEMA)
    table.merge(arrival or uuid.uuid4().hex, newest_per_product(feed), keep_newest("productid", ["d", "xml"]))
    return table.read()
