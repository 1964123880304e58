"""One-day reports.

Each report is a handful of rows for day D computed from the topic tables or
daily summaries. Single-row reports are global aggregates (partial counts per
task, one tiny final merge), so they return one row even on empty input, with
counts 0 and ratios NULL. Reports combining several sources aggregate a
tagged union of them once instead of joining one-row results.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import (
    day_label,
    month_end,
    month_start,
    shift,
    wall_time,
    week_start,
)
from martflow.functions.measures import count_where, percent, ratio
from martflow.operators.daily import MONEY


def _d(day: _dt.date) -> Column:
    return F.lit(day)


def _between(c: str, lo: _dt.date, hi: _dt.date) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


# ---------------------------------------------------------------- devices


def _device_counts(day: _dt.date, lags: tuple[int, ...] = (1, 2, 3), days: int = 7
                   ) -> list[Column]:
    """Every count the snapshot reports need, as aggregates over the device topic."""
    w = week_start(day)
    first, last = F.col("login_date_first"), F.col("login_date_last")
    aggs = [
        count_where(last == _d(day)).alias("day_count"),
        count_where(last.between(F.lit(w), F.lit(shift(w, 6)))).alias("wk_count"),
        count_where(last.between(F.lit(month_start(day)), F.lit(month_end(day)))).alias("mn_count"),
        count_where(first == _d(day)).alias("new_mid_count"),
        count_where((first == last) & (last <= _d(shift(day, -days)))).alias("silent_count"),
        count_where(last <= _d(shift(day, -days))).alias("wastage_count"),
    ]
    for n in lags:
        cohort = first == _d(shift(day, -n))
        aggs += [count_where(cohort).alias(f"new_{n}"),
                 count_where(cohort & (last == _d(day))).alias(f"ret_{n}")]
    return aggs


def _from_counts(one: DataFrame, day: _dt.date, lags: tuple[int, ...] = (1, 2, 3)
                 ) -> dict[str, DataFrame]:
    rows = F.array(*[F.struct(
        _d(shift(day, -n)).alias("create_date"), F.lit(n).cast("bigint").alias("retention_day"),
        F.col(f"ret_{n}").alias("retention_count"), F.col(f"new_{n}").alias("new_mid_count"))
        for n in lags])
    return {
        "active_devices": one.select(
            _d(day).alias("dt"), "day_count", "wk_count", "mn_count",
            F.lit("Y" if day.weekday() == 6 else "N").alias("is_weekend"),
            F.lit("Y" if day == month_end(day) else "N").alias("is_monthend")),
        "new_devices": one.select(_d(day).alias("dt"), _d(day).alias("create_date"),
                                  "new_mid_count"),
        "silent_devices": one.select(_d(day).alias("dt"), "silent_count"),
        "churned_devices": one.select(_d(day).alias("dt"), "wastage_count"),
        "device_retention": one.select(F.inline(rows)).select(
            _d(day).alias("dt"), "create_date", "retention_day", "retention_count",
            "new_mid_count",
            percent(F.col("retention_count"), F.col("new_mid_count")).alias("retention_ratio")),
    }


def device_counts(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """One row with every count the five device snapshot reports need (one scan)."""
    return device_topic.agg(*_device_counts(day))


def device_snapshot_reports(counts: DataFrame, day: _dt.date) -> dict[str, DataFrame]:
    """Active, new, silent and churned devices and retention from ``device_counts``.

    Storing the one-row counts first lets all five reports be written while
    the (large) device snapshot is scanned once.
    """
    return _from_counts(counts, day)


def active_devices(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """Devices last seen on D, in D's Monday-to-Sunday week and in D's month."""
    return _from_counts(device_topic.agg(*_device_counts(day)), day)["active_devices"]


def new_devices(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """Devices first seen on D."""
    return _from_counts(device_topic.agg(*_device_counts(day)), day)["new_devices"]


def silent_devices(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """Devices seen on a single day that lies at least seven days before D."""
    return _from_counts(device_topic.agg(*_device_counts(day)), day)["silent_devices"]


def churned_devices(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """Devices whose last launch is at least seven days before D."""
    return _from_counts(device_topic.agg(*_device_counts(day)), day)["churned_devices"]


def device_retention(device_topic: DataFrame, day: _dt.date) -> DataFrame:
    """One row per lag n in 1..3: the cohort first seen on D-n and how many were active on D.

    ``inline`` turns the one-row aggregate into rows, so an empty cohort still yields its row.
    """
    return _from_counts(device_topic.agg(*_device_counts(day)), day)["device_retention"]


def returning_devices(device_topic: DataFrame, device_daily: DataFrame, day: _dt.date
                      ) -> DataFrame:
    """Devices seen this week, first seen before it, and absent all of last week."""
    w = week_start(day)
    last_week = (device_daily.where(_between("dt", shift(w, -7), shift(w, -1)))
                 .select(F.col("mid_id").alias("seen_mid")).distinct())
    back = device_topic.where((F.col("login_date_last") >= _d(w))
                              & (F.col("login_date_first") < _d(w)))
    # NULL device ids are one device, so the anti join must match NULL to NULL.
    kept = back.join(last_week, back["mid_id"].eqNullSafe(last_week["seen_mid"]), "left_anti")
    return kept.agg(F.count(F.lit(1)).cast("bigint").alias("back_count")).select(
        _d(day).alias("dt"), F.lit(day_label(w, shift(w, 6))).alias("wk_dt"), "back_count")


def returning_devices_from_days(device_daily: DataFrame, day: _dt.date) -> DataFrame:
    """The same count from every device day up to D: one aggregate per device and no join."""
    w = week_start(day)
    devices = device_daily.where(F.col("dt") <= _d(day)).groupBy("mid_id").agg(
        F.min("dt").alias("first"), F.max("dt").alias("last"),
        F.count_if(_between("dt", shift(w, -7), shift(w, -1))).alias("last_week"))
    back = (F.col("first") < _d(w)) & (F.col("last") >= _d(w)) & (F.col("last_week") == 0)
    return devices.agg(count_where(back).alias("back_count")).select(
        _d(day).alias("dt"), F.lit(day_label(w, shift(w, 6))).alias("wk_dt"), "back_count")


def _bit(position: Column) -> Column:
    """A bigint with only bit ``position`` set (exact for positions below 53)."""
    return F.pow(F.lit(2), position).cast("bigint")


def consecutive_weeks(device_daily: DataFrame, day: _dt.date, weeks: int = 3) -> DataFrame:
    """Devices active in each of the last ``weeks`` weeks up to D (the current one partial).

    Each device's active weeks become a bit mask; a device qualifies when all
    bits are set. One aggregate per device (at most one row per device-day).
    """
    w = week_start(day)
    lo = shift(w, -7 * (weeks - 1))
    rows = device_daily.where(_between("dt", lo, day))
    bit = _bit(F.floor(F.datediff(F.col("dt"), _d(lo)) / 7))
    per_device = rows.groupBy("mid_id").agg(F.bit_or(bit).alias("mask"))
    full = (1 << weeks) - 1
    return per_device.agg(count_where(F.col("mask") == full).alias("continuity_count")).select(
        _d(day).alias("dt"), F.lit(day_label(lo, shift(w, 6))).alias("wk_dt"), "continuity_count")


def consecutive_days(device_daily: DataFrame, day: _dt.date, span: int = 7, run: int = 3
                     ) -> DataFrame:
    """Devices with ``run`` or more consecutive active days within the ``span`` days ending D.

    Active days become a bit mask per device; ``run`` consecutive set bits are
    found by and-ing the mask with its shifts. No window or sort is needed.
    """
    lo = shift(day, -(span - 1))
    rows = device_daily.where(_between("dt", lo, day))
    bit = _bit(F.datediff(F.col("dt"), _d(lo)))
    per_device = rows.groupBy("mid_id").agg(F.bit_or(bit).alias("mask"))
    streak = F.col("mask")
    for k in range(1, run):
        streak = streak.bitwiseAND(F.shiftright(F.col("mask"), k))
    return per_device.agg(count_where(streak != 0).alias("continuity_count")).select(
        _d(day).alias("dt"), F.lit(day_label(lo, day)).alias("wk_dt"), "continuity_count")


# ---------------------------------------------------------------- members


def member_summary(user_topic: DataFrame, day: _dt.date) -> DataFrame:
    """Active, new, paying and new paying users on D, with activity and payment shares."""
    one = user_topic.agg(
        count_where(F.col("login_date_last") == _d(day)).alias("day_users"),
        count_where(F.col("login_date_first") == _d(day)).alias("day_new_users"),
        count_where(F.col("payment_date_first") == _d(day)).alias("day_new_payment_users"),
        count_where(F.col("payment_count") > 0).alias("payment_users"),
        F.count(F.lit(1)).cast("bigint").alias("users"))
    return one.select(
        _d(day).alias("dt"), "day_users", "day_new_users", "day_new_payment_users",
        "payment_users", "users",
        ratio(F.col("day_users"), F.col("users")).alias("day_users2users"),
        ratio(F.col("payment_users"), F.col("users")).alias("payment_users2users"),
        ratio(F.col("day_new_users"), F.col("day_users")).alias("day_new_users2users"))


def conversion_funnel(active: DataFrame, user_daily: DataFrame, day: _dt.date) -> DataFrame:
    """Visitors, then users who carted, ordered and paid on D, each stage over the previous × 100.

    ``active`` is the active_devices row for D. Stages are independent counts.
    The visitor row and the user rows are unioned and aggregated once, so no
    join is planned.
    """
    rows = active.select(F.col("day_count").alias("visitors")).unionByName(
        user_daily.where(F.col("dt") == _d(day)).select("cart_count", "order_count",
                                                        "payment_count"),
        allowMissingColumns=True)
    one = rows.agg(
        F.coalesce(F.max("visitors"), F.lit(0)).cast("bigint").alias("total_visitor_m_count"),
        count_where(F.col("cart_count") > 0).alias("cart_u_count"),
        count_where(F.col("order_count") > 0).alias("order_u_count"),
        count_where(F.col("payment_count") > 0).alias("payment_u_count"))
    return one.select(
        _d(day).alias("dt"), "total_visitor_m_count", "cart_u_count",
        percent(F.col("cart_u_count"), F.col("total_visitor_m_count"))
        .alias("visitor2cart_convert_ratio"),
        "order_u_count",
        percent(F.col("order_u_count"), F.col("cart_u_count")).alias("cart2order_convert_ratio"),
        "payment_u_count",
        percent(F.col("payment_u_count"), F.col("order_u_count"))
        .alias("order2payment_convert_ratio"))


# ---------------------------------------------------------------- products


def product_counts(sku_topic: DataFrame, day: _dt.date) -> DataFrame:
    """SKUs with any activity to date, and their distinct SPUs with NULL counted as one."""
    per_spu = sku_topic.groupBy("spu_id").agg(F.count(F.lit(1)).alias("skus"))
    return per_spu.agg(
        F.coalesce(F.sum("skus"), F.lit(0)).cast("bigint").alias("sku_num"),
        F.count(F.lit(1)).cast("bigint").alias("spu_num"),
    ).select(_d(day).alias("dt"), "sku_num", "spu_num")


def _of(df: DataFrame, day: _dt.date | None) -> DataFrame:
    """The rows of D, or those of every day."""
    return df if day is None else df.where(F.col("dt") == _d(day))


def top_n(df: DataFrame, measure: Column, name: str, day: _dt.date | None, n: int = 10,
          ascending: bool = False) -> DataFrame:
    """The ``n`` rows with the highest ``measure`` (NULLs last), ties to the smaller sku_id.

    ``orderBy`` + ``limit`` plans as a per-task top-n and one final merge.
    ``ascending`` takes the lowest instead. Without a day, each ``dt`` has its own list.
    """
    order = F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()
    if day is None:
        rank = F.row_number().over(Window.partitionBy("dt").orderBy(order, F.col("sku_id").asc_nulls_last()))
        return (df.select("dt", "sku_id", measure.alias(name)).withColumn("rank", rank)
                .where(F.col("rank") <= n).drop("rank"))
    return (df.select(_d(day).alias("dt"), "sku_id", measure.alias(name))
            .orderBy(order, F.col("sku_id").asc_nulls_last())
            .limit(n))


def top_sales(sku_daily: DataFrame, day: _dt.date | None, n: int = 10) -> DataFrame:
    rows = _of(sku_daily, day)
    return top_n(rows, F.col("payment_amount").cast(MONEY), "payment_amount", day, n)


def top_favorited(sku_daily: DataFrame, day: _dt.date | None, n: int = 10,
                  literal: bool = False) -> DataFrame:
    """Most favourited SKUs on D; ``literal`` keeps the original ascending order."""
    rows = _of(sku_daily, day)
    return top_n(rows, F.col("favor_count"), "favor_count", day, n, ascending=literal)


def top_carted(sku_daily: DataFrame, day: _dt.date | None, n: int = 10,
               literal: bool = False) -> DataFrame:
    """SKUs with most units carted on D; ``literal`` keeps the original ascending order."""
    rows = _of(sku_daily, day)
    return top_n(rows, F.col("cart_num"), "cart_num", day, n, ascending=literal)


def top_refund_rate(sku_topic: DataFrame, day: _dt.date | None, n: int = 10) -> DataFrame:
    ratio_ = percent(F.col("refund_last_30d_count"), F.col("payment_last_30d_count"))
    return top_n(sku_topic, ratio_, "refund_ratio", day, n)


def top_bad_reviews(sku_daily: DataFrame, day: _dt.date | None, n: int = 10) -> DataFrame:
    rows = _of(sku_daily, day)
    total = (F.col("appraise_good_count") + F.col("appraise_mid_count")
             + F.col("appraise_bad_count") + F.col("appraise_default_count"))
    return top_n(rows, percent(F.col("appraise_bad_count"), total), "appraise_bad_ratio", day, n)


# ---------------------------------------------------------------- sales


def order_measures() -> list[Column]:
    return [F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
            count_where(F.col("order_count") > 0).alias("order_users")]


def payment_measures() -> list[Column]:
    """Over payments per user, payments per SKU (``sku_payments``) and waits of orders (``wait_seconds``)."""
    return [F.coalesce(F.sum("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
            F.coalesce(F.sum("payment_amount"), F.lit(0)).cast(MONEY).alias("payment_amount"),
            count_where(F.col("payment_count") > 0).alias("payment_user_count"),
            count_where(F.col("sku_payments") > 0).alias("payment_sku_count"),
            (F.avg("wait_seconds") / 60).cast("double").alias("payment_avg_time")]


def order_summary(user_daily: DataFrame, day: _dt.date) -> DataFrame:
    rows = user_daily.where(F.col("dt") == _d(day))
    return rows.agg(*order_measures()).select(_d(day).alias("dt"), "order_count", "order_amount", "order_users")


def payment_summary(user_daily: DataFrame, sku_daily: DataFrame, orders: DataFrame,
                    day: _dt.date) -> DataFrame:
    """Payments on D, paying users and SKUs, and mean minutes from order to payment.

    ``orders`` is the accumulated order fact as of D; the mean covers orders
    created on D and paid no later than the end of D. The three sources are
    unioned with a tag and aggregated once.
    """
    start = _dt.datetime.combine(day, _dt.time())
    end = start + _dt.timedelta(days=1)
    users = user_daily.where(F.col("dt") == _d(day)).select(
        F.lit("u").alias("src"), "payment_count", "payment_amount")
    skus = sku_daily.where(F.col("dt") == _d(day)).select(
        F.lit("s").alias("src"), F.col("payment_count").alias("sku_payments"))
    paid = orders.where((F.col("create_time") >= wall_time(start))
                        & (F.col("create_time") < wall_time(end))
                        & F.col("payment_time").isNotNull()
                        & (F.col("payment_time") < wall_time(end)))
    secs = F.timestamp_diff("SECOND", F.col("create_time"), F.col("payment_time"))
    waits = paid.select(F.lit("o").alias("src"), secs.alias("wait_seconds"))
    rows = users.unionByName(skus, allowMissingColumns=True) \
        .unionByName(waits, allowMissingColumns=True)
    return rows.agg(*payment_measures()).select(_d(day).alias("dt"), "payment_count", "payment_amount", "payment_user_count",
             "payment_sku_count", "payment_avg_time")


def brand_repurchase(sale_detail: DataFrame, categories: DataFrame, day: _dt.date) -> DataFrame:
    """Over D's month to date, per brand and top-level category: buyers with at least one,
    two and three purchases (order lines), and the shares of repeat buyers.

    ``sale_detail`` holds daily (user, SKU) purchases with the catalogue entry of the purchase
    day, so SKUs delisted since then count; ``categories`` maps each lowest-level category
    (``category3_id``) to its top-level one. Purchases are summed
    per buyer first, then counted per brand and category.
    """
    rows = sale_detail.where(_between("dt", month_start(day), day))
    top = categories.select(F.col("category3_id").alias("sku_category3_id"), "category1_id",
                            "category1_name").dropDuplicates(["sku_category3_id"])
    rows = rows.join(top, "sku_category3_id")
    keys = ["sku_tm_id", "category1_id", "category1_name"]
    per_user = rows.groupBy("user_id", *keys).agg(F.sum("order_count").alias("buys"))
    out = per_user.groupBy(*keys).agg(
        count_where(F.col("buys") >= 1).alias("buycount"),
        count_where(F.col("buys") >= 2).alias("buy_twice_last"),
        count_where(F.col("buys") >= 3).alias("buy_3times_last"))
    return out.select(
        F.col("sku_tm_id").alias("tm_id"), "category1_id", "category1_name",
        "buycount", "buy_twice_last",
        ratio(F.col("buy_twice_last"), F.col("buycount")).alias("buy_twice_last_ratio"),
        "buy_3times_last",
        ratio(F.col("buy_3times_last"), F.col("buycount")).alias("buy_3times_last_ratio"),
        F.lit(day.strftime("%Y-%m")).alias("stat_mn"), _d(day).alias("stat_date"))
