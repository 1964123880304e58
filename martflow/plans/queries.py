"""Every query as a function of ``(spark, root, day=None)``.

``root`` is the folder of landed tables (``<root>/<name>.parquet``). ``day`` is
the business date D; it defaults to the latest landed log day, as a daily job
runs for the newest day. Each function returns a lazy DataFrame; nothing
passes through the driver. Queries that read to-date state build it in one
pass from all history up to D (the closed form), so they need no storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import month_start, shift, week_start
from martflow.operators import baskets, events, logs, model, reports, sessions, sketches, topics
from martflow.plans.inputs import Inputs
from martflow.sources import extract

Day = str | _dt.date | None


def _setup(spark: SparkSession, root: str, day: Day) -> tuple[Inputs, _dt.date]:
    src = Inputs(spark, root)
    return src, src.day(day)


# ---------------------------------------------------------------- log lines


def clean_log_lines(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return logs.clean_log_lines(src.lines(d, d))


def route_log_lines(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return logs.route_log_lines(src.lines(d, d))


def parse_launches(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.launches(d, d)


def parse_envelopes(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return logs.parse_envelopes(src.lines(d, d))


def explode_events(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.base_events(d, d)


def _typed(event_name: str):
    def query(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
        src, d = _setup(spark, root, day)
        return events.event_table(src.base_events(d, d), event_name)
    query.__name__ = events.EVENT_TABLES[event_name]
    query.__doc__ = f"Typed rows of the '{event_name}' events of D."
    return query


display_events = _typed("display")
newsdetail_events = _typed("newsdetail")
loading_events = _typed("loading")
ad_events = _typed("ad")
notification_events = _typed("notification")
background_events = _typed("active_background")
comment_events = _typed("comment")
favorites_events = _typed("favorites")
praise_events = _typed("praise")
error_events = _typed("error")


# ---------------------------------------------------------------- daily summaries


def device_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.device_daily(d, d)


def user_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.user_daily(d, d)


def sku_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.sku_daily(d, d)


def coupon_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.coupon_daily(d, d)


def sale_detail_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.sale_detail_daily(d, d)


# ---------------------------------------------------------------- topics (closed form)


def device_topic(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return topics.device_topic(src.device_daily(None, d), d)


def user_topic(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return topics.user_topic(src.user_daily(None, d), d)


def sku_topic(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return topics.sku_topic(src.sku_daily(None, d), src.table("sku_info"), d)


def coupon_topic(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return topics.coupon_topic(src.coupon_daily(None, d), d)


# ---------------------------------------------------------------- device reports


def _device_topic(src: Inputs, d: _dt.date) -> DataFrame:
    return topics.device_topic(src.device_daily(None, d), d)


def active_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Reads no day before D's week and month: those cannot change who was last seen in them."""
    src, d = _setup(spark, root, day)
    recent = src.device_daily(min(week_start(d), month_start(d)), d)
    return reports.active_devices(topics.device_topic(recent, d), d)


def new_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.new_devices(_device_topic(src, d), d)


def silent_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.silent_devices(_device_topic(src, d), d)


def churned_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.churned_devices(_device_topic(src, d), d)


def device_retention(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.device_retention(_device_topic(src, d), d)


def returning_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.returning_devices_from_days(src.device_daily(None, d), d)


def consecutive_weeks(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.consecutive_weeks(src.device_daily(shift(week_start(d), -14), d), d)


def consecutive_days(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.consecutive_days(src.device_daily(shift(d, -6), d), d)


def approx_active_devices(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    first = min(week_start(d), d.replace(day=1))
    return sketches.approx_active_devices(sketches.daily_device_sketches(src.launches(first, d)), d)


# ---------------------------------------------------------------- member and sales reports


def member_summary(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.member_summary(topics.user_topic(src.user_daily(None, d), d), d)


def conversion_funnel(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Reads D only: a device with a launch on D was last seen on D."""
    src, d = _setup(spark, root, day)
    active = reports.active_devices(topics.device_topic(src.device_daily(d, d), d), d)
    return reports.conversion_funnel(active, src.user_daily(d, d), d)


def product_counts(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.product_counts(
        topics.sku_topic(src.sku_daily(None, d), src.table("sku_info"), d), d)


def top_sales(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.top_sales(src.sku_daily(d, d), d)


def top_favorited(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.top_favorited(src.sku_daily(d, d), d)


def top_carted(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.top_carted(src.sku_daily(d, d), d)


def top_refund_rate(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.top_refund_rate(
        topics.sku_topic(src.sku_daily(None, d), src.table("sku_info"), d), d)


def top_bad_reviews(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.top_bad_reviews(src.sku_daily(d, d), d)


def order_summary(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.order_summary(src.user_daily(d, d), d)


def payment_summary(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return reports.payment_summary(src.user_daily(d, d), src.sku_daily(d, d),
                                   src.orders_created(d, d), d)


def bought_together(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Pairs of SKUs bought in one order, over every order line up to D."""
    src, d = _setup(spark, root, day)
    return baskets.bought_together(src.table("order_detail").where(F.col("dt") <= F.lit(d)))


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every device over the whole landed log."""
    return sessions.app_sessions(logs.log_records(Inputs(spark, root).table("app_log")))


# ---------------------------------------------------------------- shop extracts


def extract_new_rows(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Rows the append-only tables gained on D, by their time column, whatever their dt."""
    src, d = _setup(spark, root, day)
    parts = []
    for name, col in extract.NEW_ROW_TIMES.items():
        rows = extract.extract_new(src.table(name), col, d)
        parts.append(rows.select(F.lit(name).alias("table_name"), "id",
                                 F.col(col).alias("event_time")).dropDuplicates(["id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_changed_rows(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Rows of the mutable tables created or changed on D, judged on each id's state as of D."""
    src, d = _setup(spark, root, day)
    parts = []
    for name, cols in extract.CHANGE_TIMES.items():
        state = extract.state_as_of(src.table(name), d)
        rows = extract.extract_changed(state, cols, d)
        parts.append(rows.select(F.lit(name).alias("table_name"), "id", "changed_time"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_order_lines(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    orders = src.table("order_info").where(F.col("dt") <= F.lit(d))
    return extract.extract_order_lines(src.table("order_detail"), orders, d)


# ---------------------------------------------------------------- detail layer


def fact_order_detail(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_order_detail(src.table("order_detail"), src.table("order_info"), d)


def fact_payment(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_payment(src.table("payment_info"), src.table("order_info"), d)


def fact_refund(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_refund(src.table("order_refund_info"), d)


def fact_review(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_review(src.table("comment_info"), d)


def fact_cart_snapshot(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_cart_snapshot(src.table("cart_info"), d)


def fact_favorite_snapshot(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.fact_favorite_snapshot(src.table("favor_info"), d)


def user_history(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.user_history(d)


def order_milestones(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    log = src.table("order_status_log").where(F.col("dt") == F.lit(d))
    return model.order_milestones(log).drop("dt")


def merge_coupon_use(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return model.merge_coupon_use(src.table("coupon_use"), d)


def merge_orders(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src, d = _setup(spark, root, day)
    return src.merged_orders(d)


def device_daily_sketches(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Per landed day up to D: an HLL sketch of launching devices, launch rows, NULL-device flag."""
    src, d = _setup(spark, root, day)
    return sketches.daily_device_sketches(src.launches(None, d))


def log_quality_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Validation and parsing outcome of every landed log day up to D."""
    src, d = _setup(spark, root, day)
    return logs.log_quality(src.lines(None, d))
