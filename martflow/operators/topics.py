"""To-date topic tables: one row per entity as of day D.

Each topic has two forms that must agree:

* ``*_topic(daily, D)`` – the closed form, one aggregate over every daily row
  with ``dt <= D``. Used for bootstraps and one-off queries.
* ``fold_*_topic(prev, ...)`` – the daily step: the snapshot for D-1 joined
  (full outer, NULL keys matching each other) with the summaries of D.

Trailing measures cover ``[D - trailing_days, D]`` (31 days by default) and are
recomputed from the daily summaries, so they fall back to 0 as days age out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.operators.daily import MONEY, SKU_MEASURES
from martflow.schemas import DEVICE_ATTRIBUTES

TRAILING_DAYS = 30


def _upto(df: DataFrame, day: _dt.date) -> DataFrame:
    return df.where(F.col("dt") <= F.lit(day))


def _on(day: _dt.date) -> Column:
    return F.col("dt") == F.lit(day)


def _since(day: _dt.date, days: int) -> Column:
    return F.col("dt") >= F.lit(shift(day, -days))


def _sum_if(cond: Column, c: str, dtype: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(dtype)


def _full(prev: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, NULL keys matching each other."""
    p, n = prev.alias("p"), new.alias("n")
    return p.join(n, F.col(f"p.{key}").eqNullSafe(F.col(f"n.{key}")), "full")


def _add(c: str, dtype: str = "bigint") -> Column:
    return (F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).cast(dtype)


# ---------------------------------------------------------------- devices

DEVICE_TOPIC_COLUMNS = ["mid_id", *DEVICE_ATTRIBUTES, "login_date_first", "login_date_last",
                        "login_day_count", "login_count", "dt"]


def device_topic(device_daily: DataFrame, day: _dt.date) -> DataFrame:
    """Per device: latest day's attributes, first and last launch day, launches on D and in total."""
    rows = _upto(device_daily, day)
    latest = F.max_by(F.struct(*DEVICE_ATTRIBUTES), "dt")
    out = rows.groupBy("mid_id").agg(
        latest.alias("a"),
        F.min("dt").alias("login_date_first"),
        F.max("dt").alias("login_date_last"),
        _sum_if(_on(day), "login_count", "bigint").alias("login_day_count"),
        F.sum("login_count").cast("bigint").alias("login_count"))
    return out.select("mid_id", *[F.col("a")[c].alias(c) for c in DEVICE_ATTRIBUTES],
                      "login_date_first", "login_date_last", "login_day_count", "login_count",
                      F.lit(day).alias("dt"))


def fold_device_topic(prev: DataFrame, today: DataFrame, day: _dt.date) -> DataFrame:
    """Snapshot for D from the snapshot for D-1 and device_daily rows of D."""
    j = _full(prev, today.where(_on(day)), "mid_id")
    seen = F.col("n.login_count").isNotNull()
    attrs = [F.when(seen, F.col(f"n.{c}")).otherwise(F.col(f"p.{c}")).alias(c)
             for c in DEVICE_ATTRIBUTES]
    return j.select(
        F.coalesce(F.col("n.mid_id"), F.col("p.mid_id")).alias("mid_id"), *attrs,
        F.coalesce(F.col("p.login_date_first"), F.lit(day)).alias("login_date_first"),
        F.when(seen, F.lit(day)).otherwise(F.col("p.login_date_last")).alias("login_date_last"),
        F.coalesce(F.col("n.login_count"), F.lit(0)).cast("bigint").alias("login_day_count"),
        _add("login_count").alias("login_count"),
        F.lit(day).alias("dt"))


# ---------------------------------------------------------------- users

USER_TOPIC_COLUMNS = [
    "user_id", "login_date_first", "login_date_last", "login_count", "login_last_30d_count",
    "order_date_first", "order_date_last", "order_count", "order_amount",
    "order_last_30d_count", "order_last_30d_amount",
    "payment_date_first", "payment_date_last", "payment_count", "payment_amount",
    "payment_last_30d_count", "payment_last_30d_amount", "dt"]


def _user_trailing(user_daily: DataFrame, day: _dt.date, days: int,
                   literal: bool = False) -> list[Column]:
    recent = _since(day, days)
    # The original report counted days with an order here; ``literal`` keeps that.
    active = "order_count" if literal else "login_count"
    return [
        F.coalesce(F.count_if(recent & (F.col(active) > 0)), F.lit(0))
        .cast("bigint").alias("login_last_30d_count"),
        _sum_if(recent, "order_count", "bigint").alias("order_last_30d_count"),
        _sum_if(recent, "order_amount", MONEY).alias("order_last_30d_amount"),
        _sum_if(recent, "payment_count", "bigint").alias("payment_last_30d_count"),
        _sum_if(recent, "payment_amount", MONEY).alias("payment_last_30d_amount"),
    ]


def user_topic(user_daily: DataFrame, day: _dt.date, trailing_days: int = TRAILING_DAYS,
               literal: bool = False) -> DataFrame:
    """Per user: first/last launch, order and payment days, lifetime and trailing totals.

    With ``literal``, ``login_last_30d_count`` counts days with an order, as the
    original report did.
    """
    rows = _upto(user_daily, day)

    def first_last(measure: str, name: str) -> list[Column]:
        active = F.col(measure) > 0
        return [F.min(F.when(active, F.col("dt"))).alias(f"{name}_date_first"),
                F.max(F.when(active, F.col("dt"))).alias(f"{name}_date_last")]

    out = rows.groupBy("user_id").agg(
        *first_last("login_count", "login"),
        F.coalesce(F.count_if(F.col("login_count") > 0), F.lit(0)).cast("bigint").alias("login_count"),
        *first_last("order_count", "order"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
        *first_last("payment_count", "payment"),
        F.coalesce(F.sum("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast(MONEY).alias("payment_amount"),
        *_user_trailing(rows, day, trailing_days, literal))
    return out.select(*USER_TOPIC_COLUMNS[:-1], F.lit(day).alias("dt"))


def fold_user_topic(prev: DataFrame, today: DataFrame, trailing: DataFrame, day: _dt.date,
                    trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Snapshot for D from D-1's snapshot, user_daily of D, and user_daily of the trailing range."""
    recent = (trailing.where(F.col("dt").between(F.lit(shift(day, -trailing_days)), F.lit(day)))
              .groupBy("user_id").agg(*_user_trailing(trailing, day, trailing_days)))
    j = _full(prev, today.where(_on(day)), "user_id")

    def first_last(measure: str, name: str) -> list[Column]:
        active = F.coalesce(F.col(f"n.{measure}"), F.lit(0)) > 0
        return [F.coalesce(F.col(f"p.{name}_date_first"), F.when(active, F.lit(day)))
                .alias(f"{name}_date_first"),
                F.when(active, F.lit(day)).otherwise(F.col(f"p.{name}_date_last"))
                .alias(f"{name}_date_last")]

    login_today = F.when(F.coalesce(F.col("n.login_count"), F.lit(0)) > 0, 1).otherwise(0)
    life = j.select(
        F.coalesce(F.col("n.user_id"), F.col("p.user_id")).alias("user_id"),
        *first_last("login_count", "login"),
        (F.coalesce(F.col("p.login_count"), F.lit(0)) + login_today).cast("bigint").alias("login_count"),
        *first_last("order_count", "order"),
        _add("order_count").alias("order_count"),
        _add("order_amount", MONEY).alias("order_amount"),
        *first_last("payment_count", "payment"),
        _add("payment_count").alias("payment_count"),
        _add("payment_amount", MONEY).alias("payment_amount"))
    out = life.join(recent, "user_id", "left")
    fill = {"login_last_30d_count": "bigint", "order_last_30d_count": "bigint",
            "order_last_30d_amount": MONEY, "payment_last_30d_count": "bigint",
            "payment_last_30d_amount": MONEY}
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast(fill[c]).alias(c) if c in fill
                        else F.col(c) for c in USER_TOPIC_COLUMNS[:-1]], F.lit(day).alias("dt"))


# ---------------------------------------------------------------- SKUs


def _split(measure: str) -> tuple[str, str]:
    prefix, rest = measure.split("_", 1)
    return prefix, rest


def sku_topic_columns() -> list[str]:
    cols = ["sku_id", "spu_id"]
    for m in SKU_MEASURES:
        prefix, rest = _split(m)
        cols += [f"{prefix}_last_30d_{rest}", m]
    return cols + ["dt"]


def _sku_trailing(day: _dt.date, days: int) -> list[Column]:
    recent = _since(day, days)
    out = []
    for m, t in SKU_MEASURES.items():
        prefix, rest = _split(m)
        out.append(_sum_if(recent, m, t).alias(f"{prefix}_last_30d_{rest}"))
    return out


def _with_spu(topic: DataFrame, skus: DataFrame, day: _dt.date) -> DataFrame:
    listed = skus.where(_on(day)).select(F.col("id").alias("sku_id"), "spu_id").distinct()
    return topic.join(listed, "sku_id", "left").select(*sku_topic_columns()[:-1],
                                                       F.lit(day).alias("dt"))


def sku_topic(sku_daily: DataFrame, skus: DataFrame, day: _dt.date,
              trailing_days: int = TRAILING_DAYS, literal: bool = False) -> DataFrame:
    """Per SKU: trailing and lifetime sums of every daily measure; SPU from D's catalogue.

    With ``literal``, lifetime ``payment_num`` and ``payment_amount`` accumulate
    the daily payment count, as the original table did.
    """
    rows = _upto(sku_daily, day)
    source = {m: m for m in SKU_MEASURES}
    if literal:
        source.update(payment_num="payment_count", payment_amount="payment_count")
    totals = [F.coalesce(F.sum(source[m]), F.lit(0)).cast(t).alias(m)
              for m, t in SKU_MEASURES.items()]
    out = rows.groupBy("sku_id").agg(*_sku_trailing(day, trailing_days), *totals)
    return _with_spu(out, skus, day)


def fold_sku_topic(prev: DataFrame, today: DataFrame, trailing: DataFrame, skus: DataFrame,
                   day: _dt.date, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    recent = (trailing.where(F.col("dt").between(F.lit(shift(day, -trailing_days)), F.lit(day)))
              .groupBy("sku_id").agg(*_sku_trailing(day, trailing_days)))
    j = _full(prev.drop("spu_id"), today.where(_on(day)), "sku_id")
    life = j.select(F.coalesce(F.col("n.sku_id"), F.col("p.sku_id")).alias("sku_id"),
                    *[_add(m, t).alias(m) for m, t in SKU_MEASURES.items()])
    out = life.join(recent, "sku_id", "left")
    fills = []
    for m, t in SKU_MEASURES.items():
        prefix, rest = _split(m)
        name = f"{prefix}_last_30d_{rest}"
        fills.append(F.coalesce(F.col(name), F.lit(0)).cast(t).alias(name))
    out = out.select("sku_id", *fills, *SKU_MEASURES)
    return _with_spu(out, skus, day)


# ---------------------------------------------------------------- coupons

COUPON_TOPIC_COLUMNS = ["coupon_id", "get_day_count", "using_day_count", "used_day_count",
                        "get_count", "using_count", "used_count", "dt"]


def coupon_topic(coupon_daily: DataFrame, day: _dt.date) -> DataFrame:
    """Per coupon: claims, applications and uses on D and in total."""
    rows = _upto(coupon_daily, day)
    names = ["get", "using", "used"]
    out = rows.groupBy("coupon_id").agg(
        *[_sum_if(_on(day), f"{n}_count", "bigint").alias(f"{n}_day_count") for n in names],
        *[F.sum(f"{n}_count").cast("bigint").alias(f"{n}_count") for n in names])
    return out.select(*COUPON_TOPIC_COLUMNS[:-1], F.lit(day).alias("dt"))


def fold_coupon_topic(prev: DataFrame, today: DataFrame, day: _dt.date) -> DataFrame:
    j = _full(prev, today.where(_on(day)), "coupon_id")
    names = ["get", "using", "used"]
    return j.select(
        F.coalesce(F.col("n.coupon_id"), F.col("p.coupon_id")).alias("coupon_id"),
        *[F.coalesce(F.col(f"n.{n}_count"), F.lit(0)).cast("bigint").alias(f"{n}_day_count")
          for n in names],
        *[_add(f"{n}_count").alias(f"{n}_count") for n in names],
        F.lit(day).alias("dt"))


# ---------------------------------------------------------------- campaigns

ACTIVITY_TOPIC_COLUMNS = ["id", "activity_name", "activity_type", "start_time", "end_time",
                          "create_time", "order_day_count", "payment_day_count", "order_count",
                          "payment_count", "dt"]


def activity_topic(activity_daily: DataFrame, day: _dt.date) -> DataFrame:
    """Per campaign: latest attributes, orders and payments on D and to date."""
    rows = _upto(activity_daily, day)
    attrs = ["activity_name", "activity_type", "start_time", "end_time", "create_time"]
    out = rows.groupBy("id").agg(
        F.max_by(F.struct(*attrs), "dt").alias("a"),
        _sum_if(_on(day), "order_count", "bigint").alias("order_day_count"),
        _sum_if(_on(day), "payment_count", "bigint").alias("payment_day_count"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("payment_count").cast("bigint").alias("payment_count"))
    return out.select("id", *[F.col("a")[c].alias(c) for c in attrs], "order_day_count",
                      "payment_day_count", "order_count", "payment_count", F.lit(day).alias("dt"))
