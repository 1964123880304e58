"""Topic snapshots for every day of a range in one pass, from the snapshot before it and daily summaries.

The snapshot of day D is a state after D's summary row. Per entity, one placeholder row for each day it has a
snapshot on joins its summary rows; windows over these days then give running totals, trailing sums, first and
last dates and the latest attributes. An entity has at most one summary row a day, so no window outgrows the
calendar. The results equal those of folding day by day (``martflow.operators.topics``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.operators import topics
from martflow.operators.daily import MONEY, SKU_MEASURES
from martflow.schemas import DEVICE_ATTRIBUTES


class Days:
    """Running values of one entity as of each day of [first, last], read from ``daily`` and the snapshot ``prev``."""

    def __init__(self, daily: DataFrame, prev: DataFrame | None, key: str, first: _dt.date, last: _dt.date):
        self.key, self.first, self.last = key, first, last
        self.daily = daily.where(F.col("dt").between(F.lit(shift(first, -topics.TRAILING_DAYS)), F.lit(last)))
        self.prev = prev
        days = Window.partitionBy(key).orderBy(F.datediff(F.col("dt"), F.lit(first)))
        self.upto = days.rangeBetween(Window.unboundedPreceding, 0)
        self.recent = days.rangeBetween(-topics.TRAILING_DAYS, 0)
        self.same_day = days.rangeBetween(0, 0)
        self.new: dict[str, Column] = {}
        self.old: dict[str, Column] = {}
        self.out: dict[str, Column] = {}

    def total(self, name: str, dtype: str, amount: Column | None = None) -> None:
        """``name``: what the snapshot before the range held plus ``amount`` of every day since."""
        self.new[f"sum_{name}"] = F.when(F.col("dt") >= F.lit(self.first), F.col(name) if amount is None else amount)
        self.old[f"sum_{name}"] = F.col(name)
        self.out[name] = F.coalesce(F.sum(f"sum_{name}").over(self.upto), F.lit(0)).cast(dtype)

    def window(self, name: str, dtype: str, amount: Column, trailing: bool) -> None:
        """``name``: the sum of ``amount`` over the trailing days, or that of the day alone."""
        self.new[f"part_{name}"] = amount
        self.out[name] = F.coalesce(F.sum(f"part_{name}").over(self.recent if trailing else self.same_day), F.lit(0)).cast(dtype)

    def dates(self, name: str, active: Column) -> None:
        """First and last day on which ``active`` holds."""
        for end, pick in (("first", F.min), ("last", F.max)):
            column = f"{name}_date_{end}"
            self.new[f"at_{column}"] = F.when(active & (F.col("dt") >= F.lit(self.first)), F.col("dt"))
            self.old[f"at_{column}"] = F.col(column)
            self.out[column] = pick(f"at_{column}").over(self.upto)

    def latest(self, names: Iterable[str]) -> None:
        """The attributes of the latest day with a summary row."""
        row = F.struct(*names)
        self.new["latest"] = F.when(F.col("dt") >= F.lit(self.first), row)
        self.old["latest"] = row
        self.out |= {name: F.last("latest", ignorenulls=True).over(self.upto)[name] for name in names}

    def snapshots(self) -> DataFrame:
        rows = self.daily.select(self.key, "dt", *[c.alias(name) for name, c in self.new.items()])
        if self.prev is not None:
            rows = rows.unionByName(self.prev.select(self.key, F.lit(shift(self.first, -1)).alias("dt"), F.lit(True).alias("opening"),
                                                     *[c.alias(name) for name, c in self.old.items()]), allowMissingColumns=True)
        else:
            rows = rows.withColumn("opening", F.lit(None).cast("boolean"))
        known = rows.where(F.col("opening") | (F.col("dt") >= F.lit(self.first)))
        since = known.groupBy(self.key).agg(F.greatest(F.min("dt"), F.lit(self.first)).alias("since"))
        days = since.select(self.key, F.explode(F.sequence("since", F.lit(self.last))).alias("dt"), F.lit(True).alias("shown"))
        states = rows.unionByName(days, allowMissingColumns=True).select(
            self.key, "dt", "shown", *[c.alias(name) for name, c in self.out.items()])
        return states.where("shown").drop("shown")


def device_topics(device_daily: DataFrame, prev: DataFrame | None, first: _dt.date, last: _dt.date) -> DataFrame:
    days = Days(device_daily, prev, "mid_id", first, last)
    days.latest(DEVICE_ATTRIBUTES)
    days.dates("login", F.lit(True))
    days.window("login_day_count", "bigint", F.col("login_count"), trailing=False)
    days.total("login_count", "bigint")
    return days.snapshots().select(*topics.DEVICE_TOPIC_COLUMNS)


def user_topics(user_daily: DataFrame, prev: DataFrame | None, first: _dt.date, last: _dt.date) -> DataFrame:
    days = Days(user_daily, prev, "user_id", first, last)
    login = F.when(F.col("login_count") > 0, 1).otherwise(0)
    for name in ("login", "order", "payment"):
        days.dates(name, F.col(f"{name}_count") > 0)
    days.total("login_count", "bigint", login)
    days.window("login_last_30d_count", "bigint", login, trailing=True)
    for name in ("order", "payment"):
        for measure, dtype in (("count", "bigint"), ("amount", MONEY)):
            days.total(f"{name}_{measure}", dtype)
            days.window(f"{name}_last_30d_{measure}", dtype, F.col(f"{name}_{measure}"), trailing=True)
    return days.snapshots().select(*topics.USER_TOPIC_COLUMNS)


def sku_topics(sku_daily: DataFrame, prev: DataFrame | None, skus: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``skus`` is the catalogue of every day; a snapshot takes the SPU from that of its own day."""
    days = Days(sku_daily, prev, "sku_id", first, last)
    for measure, dtype in SKU_MEASURES.items():
        prefix, rest = measure.split("_", 1)
        days.total(measure, dtype)
        days.window(f"{prefix}_last_30d_{rest}", dtype, F.col(measure), trailing=True)
    listed = skus.where(F.col("dt").between(F.lit(first), F.lit(last))).select("dt", F.col("id").alias("sku_id"), "spu_id").distinct()
    return days.snapshots().join(listed, ["dt", "sku_id"], "left").select(*topics.sku_topic_columns())


def coupon_topics(coupon_daily: DataFrame, prev: DataFrame | None, first: _dt.date, last: _dt.date) -> DataFrame:
    days = Days(coupon_daily, prev, "coupon_id", first, last)
    for name in ("get", "using", "used"):
        days.window(f"{name}_day_count", "bigint", F.col(f"{name}_count"), trailing=False)
        days.total(f"{name}_count", "bigint")
    return days.snapshots().select(*topics.COUPON_TOPIC_COLUMNS)
