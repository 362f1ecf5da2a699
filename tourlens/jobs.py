"""Scheduled jobs: each takes a SparkSession and the folder of the raw tables.

These are the entry points a scheduler calls. Each loads the tables it needs from
``tables_dir`` and runs one analysis with the parameters the report is pinned to
(run date ``config.RUN_DATE`` unless a job says otherwise). The analyses
themselves live in ``tourlens.plans`` and take DataFrames, so other dates and
parameters are one function call away.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import ORDER_STATUSES, RUN_DATE, AnalysisParams
from .operators.joins import materialize
from .plans import backtest as bt
from .plans import cleansing as cln
from .plans import feed as fd
from .plans import features as ft
from .plans import orders as od
from .plans import pairs as pa
from .plans import products as pr
from .plans import preference as pref
from .plans import views as vw
from .plans import visits as vs
from .plans.cleansing_sql import ORDER_CHANNEL_REPORT
from .session import new_location
from .sources.current_table import CurrentTable
from .sources.tables import Tables

PREFERENCE = AnalysisParams()
LEVELS = dataclasses.replace(PREFERENCE, attr="productlevel", exclude_bought=False)
CATEGORIES = dataclasses.replace(PREFERENCE, attr="productcategory")


def preference_view_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single-order buyer, pattern views in the week up to the order, bought product excluded."""
    return pref.view_distribution(spark, Tables(spark, tables_dir), [RUN_DATE], PREFERENCE)


def preference_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single-order buyer, pattern view counts with share and most-viewed flags."""
    dist = pref.view_distribution(spark, Tables(spark, tables_dir), [RUN_DATE], PREFERENCE)
    return pref.preference_profile(dist, PREFERENCE.patterns, PREFERENCE.threshold)


def preference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship preference report for the run date."""
    return pref.preference_summary(spark, Tables(spark, tables_dir), [RUN_DATE], PREFERENCE)


def category_preference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preference report with product category as the compared attribute."""
    return pref.preference_summary(spark, Tables(spark, tables_dir), [RUN_DATE], CATEGORIES)


def clean_preference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference metrics with fraud days and agents removed before the single-order test."""
    out = pref.preference_summary(spark, Tables(spark, tables_dir), [RUN_DATE], PREFERENCE,
                                  clean_scope="first_day")
    return out.select("share_orders", "total_orders", "share_ratio", "top_orders", "top_ratio")


def preference_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preference report recomputed independently for each run date of a range."""
    dates = [dt.date(2026, 9, 29) + dt.timedelta(days=i) for i in range(4)]
    return pref.preference_summary(spark, Tables(spark, tables_dir), dates, PREFERENCE)


def preference_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the report for 2026-09-30, 2026-10-01 and 2026-10-01 again into a report table
    partitioned by run date, and reads the table back: the rerun replaces its row."""
    tables = Tables(spark, tables_dir)
    path = new_location(spark, "preference_reports")
    for as_of in (dt.date(2026, 9, 30), RUN_DATE, RUN_DATE):
        pref.store_report(pref.preference_summary(spark, tables, [as_of], PREFERENCE), path, PREFERENCE)
    return pref.read_report(spark, path)


def level_view_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single-order buyer, level views in the week up to the order, bought product included."""
    return pref.view_distribution(spark, Tables(spark, tables_dir), [RUN_DATE], LEVELS)


def top_level_tie_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a buyer's matching most-viewed level is tied with another level."""
    dist = pref.view_distribution(spark, Tables(spark, tables_dir), [RUN_DATE], LEVELS)
    return pref.top_tie_ratio(dist)


def preference_by_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preference metrics per order status, cancelled and refunded orders included."""
    params = dataclasses.replace(PREFERENCE, statuses=ORDER_STATUSES)
    return pref.preference_by_status(spark, Tables(spark, tables_dir), RUN_DATE, params)


def browsed_bought_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier buyers are to book a pattern for each pattern they browsed most."""
    return pref.browsed_bought_lift(preference_view_distribution(spark, tables_dir))


def view_to_order_conversion_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of viewed segment products that the same user ordered, by days since the first view."""
    return pref.conversion_by_lag(Tables(spark, tables_dir), RUN_DATE, PREFERENCE)


def fraud_user_view_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day of click-farming users on their fraud days and on other days."""
    return pref.fraud_user_views(Tables(spark, tables_dir), pref.Run(spark, [RUN_DATE], cln.CLEANSING))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed segment orders of 90 days minus each fraud user's earliest fraud day and agents."""
    return cln.clean_orders(spark, Tables(spark, tables_dir), RUN_DATE, "first_day")


def clean_orders_all_fraud_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed orders with every qualifying fraud day of a user removed."""
    return cln.clean_orders(spark, Tables(spark, tables_dir), RUN_DATE, "all_days")


def clean_orders_without_fraud_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed orders with every order of a fraud user removed."""
    return cln.clean_orders(spark, Tables(spark, tables_dir), RUN_DATE, "user")


def clean_orders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cleansed orders per user."""
    return cln.orders_per_user(clean_orders(spark, tables_dir))


def repeat_clean_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with two or more cleansed orders."""
    return cln.repeat_buyers(clean_orders(spark, tables_dir), 2)


def order_exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment order row with flags for fraud first day, any fraud day and agent."""
    return cln.exclusion_reasons(spark, Tables(spark, tables_dir), RUN_DATE)


def daily_order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: completed, segment and clean order rows."""
    return cln.daily_order_funnel(spark, Tables(spark, tables_dir), RUN_DATE)


def agent_order_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: segment orders and the share placed by flagged travel agents."""
    return cln.agent_order_share_daily(spark, Tables(spark, tables_dir), RUN_DATE)


def pattern_alternatives_not_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleansed order paired with every segment pattern it did not buy."""
    return cln.pattern_alternatives(clean_orders(spark, tables_dir))


def booking_value_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and pattern, the value of cleansed orders at the supplier price valid that day."""
    return cln.booking_value_daily(clean_orders(spark, tables_dir), Tables(spark, tables_dir).product_feed)


def order_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed orders and buyers per sales channel and pattern with subtotals, from SQL text."""
    return cln.sql_report(ORDER_CHANNEL_REPORT, orders=clean_orders(spark, tables_dir))


def booking_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order form: what the visitor viewed before in the session, the channel, and whether they paid."""
    return vs.booking_paths(Tables(spark, tables_dir).page_visits)


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per marketing channel: credited to a journey's first session, its last, and all evenly."""
    return vs.channel_attribution(Tables(spark, tables_dir).page_visits)


def co_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the ten products most often viewed by the same users on the same day."""
    t = Tables(spark, tables_dir)
    return pa.co_viewed_products(t.product_views, t.agent_flags, LATEST_SNAPSHOT)


def interest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which interests of travellers go together more often than chance."""
    t = Tables(spark, tables_dir)
    return pa.interest_pairs(t.user_tags, t.tag_dictionary, LATEST_SNAPSHOT)


def view_order_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and users per lag day between a buyer's views and the order."""
    counts = pref.buyer_view_counts(spark, Tables(spark, tables_dir), [RUN_DATE], PREFERENCE)
    return pref.view_order_lag_histogram(counts)


def daily_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view day: all, identified and identified segment-product views."""
    t = Tables(spark, tables_dir)
    return vw.daily_view_counts(t.product_views, t.product_daily)


def agent_view_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view day: the share of identified views made by flagged agent accounts."""
    t = Tables(spark, tables_dir)
    return vw.agent_view_share_daily(t.product_views, t.agent_flags, RUN_DATE - dt.timedelta(days=1))


def distinct_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct identified viewers per product and day."""
    return vw.distinct_viewers_per_product(Tables(spark, tables_dir).product_views)


def distinct_viewers_per_product_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identified viewers per product and day (HLL sketch)."""
    return vw.distinct_viewers_per_product_approx(Tables(spark, tables_dir).product_views)


def views_per_user_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of views per identified user."""
    return vw.views_per_user_quantiles_approx(Tables(spark, tables_dir).product_views)


def peak_view_hour_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the hour of day with the most views."""
    return vw.peak_view_hour_per_product(Tables(spark, tables_dir).product_views)


def product_daily_view_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: total views, busiest day, active days, rows with a user."""
    return vw.product_daily_view_stats(Tables(spark, tables_dir).product_views)


def top_product_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most viewed product of each day."""
    return vw.top_product_per_day(Tables(spark, tables_dir).product_views)


def user_day_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: views and the sorted list of viewed product ids."""
    return vw.user_day_viewed_products(Tables(spark, tables_dir).product_views)


def distinct_user_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-product pairs with first view day and view count."""
    return vw.distinct_user_product_pairs(Tables(spark, tables_dir).product_views)


def user_view_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last view and the elapsed time in several units."""
    return vw.user_view_span(Tables(spark, tables_dir).product_views)


def sorted_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole view log sorted by day, time, user and product."""
    return vw.sorted_views(Tables(spark, tables_dir).product_views)


def latest_views_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most recent views in a total order."""
    return vw.latest_views(Tables(spark, tables_dir).product_views, 100)


PIVOT_WINDOW = (dt.date(2026, 9, 14), dt.date(2026, 9, 29))


def user_pattern_view_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identified user: segment views of each pattern over 16 days, and their total."""
    t = Tables(spark, tables_dir)
    return vw.user_pattern_view_pivot(vw.segment_view_counts(t.product_views, t.product_daily, *PIVOT_WINDOW))


def user_top_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every most-viewed segment pattern per identified user, ties kept."""
    return vw.user_top_patterns(user_pattern_view_pivot(spark, tables_dir))


# Days of the catalogue and order snapshots the maintenance jobs work on.
INGEST_DAY = dt.date(2026, 10, 1)
SNAPSHOTS = (dt.date(2026, 9, 28), dt.date(2026, 9, 29), dt.date(2026, 9, 30), dt.date(2026, 10, 1))
LATEST_SNAPSHOT = RUN_DATE - dt.timedelta(days=1)
CONVERSION_DAYS = (dt.date(2026, 7, 2), dt.date(2026, 9, 29))
# Days whose price changes have a full week of views and orders on either side.
CHANGE_DAYS = (dt.date(2026, 7, 8), dt.date(2026, 9, 23))


def segment_product_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment product dimension by effective day, written partitioned by effday."""
    products = Tables(spark, tables_dir).product_daily
    return pr.write_segment_product_days(spark, products, new_location(spark, "segment_product_days"))


def product_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned product attribute history; conflicting product-days go to a quarantine table."""
    history, conflicts = pr.attribute_history(Tables(spark, tables_dir).product_daily)
    conflicts.write.parquet(new_location(spark, "product_attribute_conflicts"))
    return history


def level_grade_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows per level code with the decoded grade."""
    return pr.level_grade_counts(Tables(spark, tables_dir).product_daily)


def product_low_grade_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue day, the share of graded rows with a grade below 4."""
    return pr.low_grade_share(Tables(spark, tables_dir).product_daily, 4)


def product_name_drop_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product names without their last two characters."""
    return pr.name_drop_right(Tables(spark, tables_dir).product_daily, 2)


def product_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment product and day: identified views, completed orders and their ratio."""
    t = Tables(spark, tables_dir)
    return pr.conversion_daily(t.product_daily, t.product_views, t.order_detail, *CONVERSION_DAYS,
                               LATEST_SNAPSHOT)


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier price change: the product's views and orders in the week before and the week from it."""
    t = Tables(spark, tables_dir)
    return pr.price_change_effect(fd.price_versions(t.product_feed), t.product_views, t.order_detail, *CHANGE_DAYS,
                                  LATEST_SNAPSHOT)


def ingest_product_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates the newest catalogue partition and writes the clean partition."""
    products = Tables(spark, tables_dir).product_daily
    return pr.ingest_product_snapshot(spark, products, INGEST_DAY, new_location(spark, "products"),
                                      new_location(spark, "products_quarantine"))


def ingest_order_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates the newest order snapshot and writes its valid rows."""
    orders = Tables(spark, tables_dir).order_detail
    return od.ingest_order_snapshot(spark, orders, INGEST_DAY, new_location(spark, "orders"),
                                    new_location(spark, "orders_quarantine"))


def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-orders table upserted from the daily snapshots in day order."""
    table = CurrentTable(spark, new_location(spark, "current_orders"), od.CURRENT_SCHEMA)
    return od.apply_order_snapshots(spark, Tables(spark, tables_dir).order_detail, SNAPSHOTS, table)


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of orders between consecutive snapshots."""
    return od.status_changes(Tables(spark, tables_dir).order_detail, SNAPSHOTS)


def order_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that reached the snapshots later than due."""
    return od.late_arrivals(Tables(spark, tables_dir).order_detail, SNAPSHOTS[0], SNAPSHOTS[-1])


def order_product_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders with the product their text means and its newest listing by the order day."""
    t = Tables(spark, tables_dir)
    return od.repaired_orders(t.order_detail, t.product_daily, LATEST_SNAPSHOT, *CONVERSION_DAYS)


def fraud_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rows attached to orders by order id, else by user and order day."""
    t = Tables(spark, tables_dir)
    return od.fraud_attribution(t.fraud_orders, t.order_detail, LATEST_SNAPSHOT)


def user_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, all order days of the latest snapshot as one delimited string."""
    return od.user_order_dates(Tables(spark, tables_dir).order_detail, LATEST_SNAPSHOT)


def feed_title_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenated text of all title elements of each supplier description."""
    return fd.title_text(Tables(spark, tables_dir).product_feed)


def feed_itinerary_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per itinerary day of each well-formed supplier description."""
    return fd.itinerary_days(Tables(spark, tables_dir).product_feed)


def feed_attribute_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute name/value map of each supplier description."""
    return fd.attribute_map(Tables(spark, tables_dir).product_feed)


def feed_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table of the newest description per product."""
    return fd.merge_latest_versions(spark, Tables(spark, tables_dir).product_feed, new_location(spark, "feed_latest"))


def tag_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag-list row: the number of tokens and the first token."""
    return ft.token_stats(Tables(spark, tables_dir).user_tags)


def user_tag_multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-tag row with one 0/1 column per tag code of the tag dictionary."""
    t = Tables(spark, tables_dir)
    return ft.multi_hot(t.user_tags, "value", ft.vocabulary(t.tag_dictionary, "tag"), prefix="tag_")


def assemble_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking samples with profile columns, the agent flag and multi-hot user tags."""
    t = Tables(spark, tables_dir)
    vocab = ft.vocabulary(t.tag_dictionary, "tag")
    return ft.assemble_user_features(t.booking_samples, t.user_profile, t.agent_flags, t.user_tags, vocab)


def booking_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the booking classifier on the training samples, saves it, scores the held-out samples."""
    features = assemble_user_features(spark, tables_dir)
    path = new_location(spark, "booking_model")
    numeric = ft.train_booking_model(features, path)
    return ft.score_booking_model(features, path, numeric)


BACKTEST_DAYS = (dt.date(2026, 8, 19), dt.date(2026, 9, 2), dt.date(2026, 9, 16))


def booking_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a booking forecast on samples of the earlier days and scores those of the latest."""
    t = Tables(spark, tables_dir)
    samples = bt.labelled_samples(t.product_views, t.order_detail, t.product_daily, BACKTEST_DAYS, INGEST_DAY)
    samples = materialize(samples, new_location(spark, "booking_samples"))
    model = new_location(spark, "booking_forecast")
    bt.train_forecast(samples.where(F.col("d") < F.lit(BACKTEST_DAYS[-1])), model)
    return bt.score_forecast(samples.where(F.col("d") == F.lit(BACKTEST_DAYS[-1])), model)


def embedding_label_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the embeddings of its rows appended in id order."""
    return ft.concat_vectors(Tables(spark, tables_dir).embeddings, "label", "embedding", "vec_id")
