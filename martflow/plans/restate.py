"""Corrections of stored summaries, topic snapshots and reports after one day's payments arrived late."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.operators import daily, model, reports, snapshots, topics
from martflow.schemas import SHOP_TABLES
from martflow.sources.warehouse import Warehouse

SCHEMA = "table_name string, dt date, changed_rows bigint"


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``dt`` and ``changed_rows``: keys whose row was added, removed or altered, NULL being equal to NULL.

    Both versions are counted together by whole rows, so rows that stayed cancel out without a join.
    """
    names = new.columns
    rows = old.select(*names, F.lit(-1).alias("side")).unionByName(new.withColumn("side", F.lit(1)))
    altered = rows.groupBy(*names).agg(F.sum("side").alias("side")).where("side <> 0")
    return altered.select(*dict.fromkeys(["dt", key])).distinct().groupBy("dt").agg(F.count(F.lit(1)).alias("changed_rows"))


class Correction:
    """Replaces stored partitions of [first, last] and records how many keys changed in each."""

    def __init__(self, wh: Warehouse, first: _dt.date, last: _dt.date):
        self.wh, self.first, self.last = wh, first, last
        self.changes: list[tuple[str, _dt.date, int]] = []

    def store(self, new: DataFrame, table: str, key: str, last: _dt.date | None = None) -> None:
        """Bring ``table`` to ``new`` on the days up to ``last``; partitions that already equal it are not written."""
        name = table.split("/")[1]
        old = self.wh.read_days(table, self.first, last or self.last)
        new = self.wh.stage(new.select(*old.columns), f"restated/{name}", self.first)
        changed = changed_keys(old, new, key).collect()  # at most one row per day
        self.changes += [(name, r.dt, r.changed_rows) for r in changed]
        for r in changed:
            self.wh.write_day(new.where(F.col("dt") == F.lit(r.dt)), table, r.dt)


def _summaries(wh: Warehouse, day: _dt.date) -> dict[str, DataFrame]:
    raw = {n: wh.read_days(f"raw/{n}", shift(day, -1), day) for n in SHOP_TABLES}
    return {
        "user": daily.user_daily(wh.read_days("dwd/parse_launches", day, day), raw["cart_info"], raw["order_info"],
                                 raw["payment_info"], day, day),
        "sku": daily.sku_daily(raw["order_detail"], raw["order_info"], raw["payment_info"], raw["order_refund_info"],
                               raw["cart_info"], raw["favor_info"], raw["comment_info"], day, day)}


def _topics(wh: Warehouse, entity: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """The snapshots of [first, last], computed again only for the users or SKUs with payments on ``first``."""
    key, topic = f"{entity}_id", f"dwt/{entity}_topic"
    recent = wh.read_days(f"dws/{entity}_daily", shift(first, -topics.TRAILING_DAYS), last)
    paid = recent.where((F.col("dt") == F.lit(first)) & (F.col("payment_count") > 0)).select(key)
    eve = shift(first, -1)
    before = wh.read_day(topic, eve).join(paid, key, "left_semi") if wh.has_day(topic, eve) else None
    recent = recent.join(paid, key, "left_semi")
    again = snapshots.user_topics(recent, before, first, last) if entity == "user" else \
        snapshots.sku_topics(recent, before, wh.read_days("raw/sku_info", first, last), first, last)
    return wh.read_days(topic, first, last).join(paid, key, "left_anti").unionByName(again)


def _reports_of_day(wh: Warehouse, day: _dt.date) -> dict[str, tuple[str, DataFrame]]:
    """Key and rows of the reports that read the summaries of ``day`` alone."""
    users, skus = wh.read_day("dws/user_daily", day), wh.read_day("dws/sku_daily", day)
    stored = wh.read_day("ads/payment_summary", day)
    # The mean wait follows from the orders' own milestones, which no payment row changes.
    waits = stored.select("dt", "payment_avg_time")
    no_orders = wh.spark.createDataFrame([], "create_time timestamp_ntz, payment_time timestamp_ntz")
    paid = reports.payment_summary(users, skus, no_orders, day).drop("payment_avg_time").join(waits, "dt")
    return {
        "payment_summary": ("dt", paid),
        "conversion_funnel": ("dt", reports.conversion_funnel(wh.read_day("ads/active_devices", day), users, day)),
        "order_summary": ("dt", reports.order_summary(users, day)),
        **{name: ("sku_id", getattr(reports, name)(skus, day))
           for name in ("top_sales", "top_favorited", "top_carted", "top_bad_reviews")}}


def restate_payments(wh: Warehouse, day: _dt.date, last: _dt.date) -> DataFrame:
    """Correct everything stored for [day, last] after payments of ``day`` were landed again in ``raw/payment_info``.

    Payments of a day enter that day's user and SKU summaries, from there every later snapshot of the users and SKUs
    they concern, and the reports over either. Nothing before ``day`` is written, and history is read only through the
    snapshots of the eve and the trailing days. Returns ``table_name``, ``dt`` and ``changed_rows`` for each partition
    that changed. Running it again changes nothing, and a run that stopped half-way is completed by the next one,
    because the users and SKUs to follow are those with payments, not those whose summary still differs.
    """
    facts = {n: wh.read_days(f"raw/{n}", day, day) for n in ("payment_info", "order_info")}
    wh.write_day(model.fact_payment(facts["payment_info"], facts["order_info"], day), "dwd/fact_payment", day)
    correction = Correction(wh, day, last)
    for entity, summary in _summaries(wh, day).items():
        correction.store(summary, f"dws/{entity}_daily", f"{entity}_id", day)
        correction.store(_topics(wh, entity, day, last), f"dwt/{entity}_topic", f"{entity}_id")
    for name, (key, rows) in _reports_of_day(wh, day).items():
        correction.store(rows, f"ads/{name}", key, day)
    days = [shift(day, i) for i in range((last - day).days + 1)]
    for name, topic, key in (("member_summary", "user_topic", "dt"), ("product_counts", "sku_topic", "dt"),
                             ("top_refund_rate", "sku_topic", "sku_id")):
        each = [getattr(reports, name)(wh.read_day(f"dwt/{topic}", d), d) for d in days]
        correction.store(reduce(DataFrame.unionByName, each), f"ads/{name}", key)
    return wh.spark.createDataFrame(correction.changes, SCHEMA)
