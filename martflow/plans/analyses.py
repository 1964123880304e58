"""Analyses of customers' behaviour over the landed tables of a folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import month_start, to_day
from martflow.operators import funnel, logs, marketing, model, purchases
from martflow.plans.components import stored
from martflow.plans.inputs import Inputs
from martflow.plans.workspace import new_warehouse

Day = str | _dt.date | None


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The product funnel over the whole landed log. Its events are parsed once and kept, as each stage reads them."""
    events = logs.timed_events(Inputs(spark, root).table("app_log"))
    return funnel.ordered_funnel(stored(funnel.product_steps(events), "product-steps"))


def cart_price_at_order(spark: SparkSession, root: str) -> DataFrame:
    """The last cart price before every order line."""
    src = Inputs(spark, root)
    return purchases.cart_price_at_order(src.table("order_detail"), src.table("cart_info"))


def payment_delay_percentiles(spark: SparkSession, root: str, first: Day = None, last: Day = None) -> DataFrame:
    """Minutes from order to payment per day and over [first, last], by default the landed window.

    One sketch per day is stored; the percentiles are read from these.
    """
    src = Inputs(spark, root)
    lo, hi = to_day(first) if first is not None else src.first_day, src.day(last)
    wh = new_warehouse(spark, "delays")
    sketches = purchases.daily_delay_sketches(src.table("payment_info"), src.table("order_info"))
    wh.write_range(sketches.where(sketches.dt.between(lo, hi)), "dws/payment_delays", lo, hi)
    return purchases.payment_delay_percentiles(wh.read("dws/payment_delays"), lo, hi)


def repeat_purchase_curve(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """How long customers take to order again, as of D."""
    src = Inputs(spark, root)
    return purchases.repeat_purchase_curve(src.table("order_info"), src.day(day))


def campaign_performance(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Adverts, orders and payments of every campaign of D, to date."""
    src = Inputs(spark, root)
    d = src.day(day)
    links = src.table("activity_order").where(F.col("dt") <= F.lit(d))
    return marketing.campaign_performance(src.table("activity_info"), marketing.advert_counts(src.lines(None, d)), links, src.merged_orders(d), d)


def sales_cube(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Sales of D's month to date by province, category and brand, with every subtotal."""
    src = Inputs(spark, root)
    d = src.day(day)
    first = month_start(d)
    month = F.col("dt").between(F.lit(first), F.lit(d))
    paths = marketing.catalogue_paths(src.table("sku_info").where(month), src.table("base_lookup").where(month))
    return marketing.sales_cube(model.fact_order_detail(src.table("order_detail"), src.table("order_info"), first, d), paths, d)
