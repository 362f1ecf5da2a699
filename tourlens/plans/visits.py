"""Reports over the page log: what visitors did before they opened an order form.

A session can be a crawler that runs for months and holds a good part of the log. What
lies before a visit is therefore summed up in two steps: within the hour by a window over
the visits, and up to the hour by a window over one row per session and hour. No task
holds more than one hour of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CHANNELS
from ..sources.tables import identified

UNKNOWN = "unknown"


def page_visits_of(visits: DataFrame, pagetype: str) -> DataFrame:
    """The distinct visits of product pages of one type: ``sessionid``, ``productid``, ``vtime``."""
    found = visits.where((F.col("pagetype") == F.lit(pagetype)) & F.col("productid").isNotNull())
    return found.select("sessionid", "productid", "vtime").distinct()


def _viewed_before(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order forms with ``detail_views``, ``products_viewed`` and ``last`` of the session before them.

    A product is counted where the session first opens it, so a sum gives distinct products.
    """
    first = details.groupBy("sessionid", "productid").agg(F.min("vtime").alias("vtime"))
    steps = (orders.withColumn("step", F.lit("order"))
             .unionByName(details.withColumn("step", F.lit("detail")))
             .unionByName(first.withColumn("step", F.lit("first")))
             .withColumn("hour", F.unix_date(F.to_date("vtime")) * 24 + F.hour("vtime")))
    sums = {
        "detail_views": F.count_if(F.col("step") == "detail"),
        "products_viewed": F.count_if(F.col("step") == "first"),
        "last": F.max(F.when(F.col("step") == "detail", F.struct("vtime", "productid"))),
    }
    # Forms sort before the pages of the same time, which don't count as earlier.
    at = Window.partitionBy("sessionid", "hour").orderBy("vtime", F.when(F.col("step") == "order", 0).otherwise(1))
    earlier = at.rowsBetween(Window.unboundedPreceding, -1)
    in_hour = steps.select("*", *[c.over(earlier).alias(n) for n, c in sums.items()]).where("step = 'order'")
    hours = steps.groupBy("sessionid", "hour").agg(*[c.alias(n) for n, c in sums.items()])
    past = Window.partitionBy("sessionid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    until = hours.select("sessionid", "hour", F.sum("detail_views").over(past).alias("views_until"),
                         F.sum("products_viewed").over(past).alias("products_until"), F.max("last").over(past).alias("last_until"))
    zero = F.lit(0)
    return in_hour.join(until, ["sessionid", "hour"]).select(
        "sessionid", "vtime", "productid",
        F.coalesce("last", "last_until")["productid"].alias("last_viewed"),
        (F.col("detail_views") + F.coalesce("views_until", zero)).alias("detail_views"),
        (F.col("products_viewed") + F.coalesce("products_until", zero)).alias("products_viewed"))


def booking_paths(visits: DataFrame) -> DataFrame:
    """One row per order form: what its session viewed before, its channel, and whether it was paid.

    ``last_viewed`` is the last product page before the form (the greatest id where several
    share the time), ``channel`` what led to the session's first page, and ``paid`` is 1 when
    the session paid for that product at or after the form's time. Repeated rows are one visit.
    """
    orders = page_visits_of(visits, "order")
    viewed = _viewed_before(orders, page_visits_of(visits, "detail"))
    payments = (visits.where((F.col("pagetype") == "pay") & F.col("productid").isNotNull())
                .groupBy("sessionid", "productid").agg(F.max("vtime").alias("last_paid")))
    # The least of these structs is the earliest page; among several, the least channel that is set.
    entry = F.min(F.struct("vtime", F.col("referrer").isNull().alias("unset"), "referrer"))
    channels = visits.groupBy("sessionid").agg(entry.alias("entry"))
    paid = F.coalesce((F.col("last_paid") >= F.col("vtime")).cast("int"), F.lit(0))
    return (viewed.join(payments, ["sessionid", "productid"], "left").join(channels, "sessionid", "left")
            .select("sessionid", "vtime", "productid", "last_viewed", "detail_views", "products_viewed",
                    paid.alias("paid"), F.col("entry.referrer").alias("channel")))


def visitor_sessions(visits: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per session of a known visitor: ``sessionid, uid, start, channel``.

    The channel is the least known one among the session's first pages, else ``unknown``; the
    visitor is the greatest uid that the session shows.
    """
    known = F.when(F.col("referrer").isin(*channels), F.col("referrer"))
    entry = F.min(F.struct("vtime", known.isNull().alias("unset"), known.alias("channel")))
    sessions = visits.groupBy("sessionid").agg(entry.alias("entry"), F.max(F.when(identified("uid"), F.col("uid"))).alias("uid"))
    return sessions.where("uid IS NOT NULL").select(
        "sessionid", "uid", F.col("entry.vtime").alias("start"), F.coalesce("entry.channel", F.lit(UNKNOWN)).alias("channel"))


def channel_attribution(visits: DataFrame, days: int = 7, channels=CHANNELS) -> DataFrame:
    """Payments per channel, credited to the first, the last and evenly to all sessions of a journey.

    A journey is the paying session and the visitor's sessions that started before it, on the
    same day or one of the ``days - 1`` before. A payment is a distinct product of a session.

    Journeys are never listed. Sessions that start together share what lies before them, so they
    are folded into one row with counts per channel; running sums over these rows within a
    day, and over one row per day beyond it, give what each journey holds. A visitor with very
    many sessions therefore costs no more per session than others.
    """
    paid = (visits.where("pagetype = 'pay'").select("sessionid", "productid").distinct()
            .groupBy("sessionid").agg(F.count("*").alias("payments")))
    sessions = visitor_sessions(visits, channels).join(paid, "sessionid", "left")

    names = [*channels, UNKNOWN]
    of = lambda c: F.col("channel") == F.lit(c)
    started = {f"n_{c}": F.count_if(of(c)) for c in names}
    payments = {f"paid_{c}": F.coalesce(F.sum(F.when(of(c), F.col("payments"))), F.lit(0)) for c in names}
    first = F.min(F.struct("start", "sessionid", "channel"))
    moments = (sessions.groupBy("uid", "start").agg(first.alias("first"), *[c.alias(n) for n, c in (started | payments).items()])
               .withColumn("day", F.unix_date(F.to_date("start"))))

    def running(window, suffix):
        return [F.sum(n).over(window).alias(n + suffix) for n in started] + [F.min("first").over(window).alias("first" + suffix)]

    in_day = Window.partitionBy("uid", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("uid").orderBy("day").rangeBetween(1 - days, -1)
    per_day = moments.groupBy("uid", "day").agg(F.min("first").alias("first"), *[F.sum(n).alias(n) for n in started])
    total = sum((F.col(n) for n in payments), F.lit(0))
    journeys = (moments.select("*", *running(in_day, "_today")).where(total > 0)
                .join(per_day.select("uid", "day", *running(before, "_past")), ["uid", "day"]))

    earlier = {c: F.coalesce(f"n_{c}_today", F.lit(0)) + F.coalesce(f"n_{c}_past", F.lit(0)) for c in names}
    size = sum(earlier.values(), F.lit(1))
    opening = F.coalesce("first_past", "first_today")["channel"]
    credit = F.explode(F.array(*[F.struct(
        F.lit(c).alias("channel"),
        F.when(opening.isNull(), F.col(f"paid_{c}")).when(opening == F.lit(c), total).otherwise(0).alias("first_touch"),
        F.col(f"paid_{c}").alias("last_touch"),
        ((total * earlier[c] + F.col(f"paid_{c}")) / size).alias("even_credit")) for c in names]))
    return (journeys.select(credit.alias("c")).select("c.*").where("even_credit > 0").groupBy("channel")
            .agg(*[F.sum(n).alias(n) for n in ("first_touch", "last_touch", "even_credit")]))
