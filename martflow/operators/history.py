"""Device reports for every day of a range, from each device's list of active days.

A daily report for day D depends on each device's activity up to D. Instead
of recomputing every report per day, each device contributes, per report,
the intervals of days D on which it counts (for example, a churned device
counts from seven days after an active day until the day before its next
one). The intervals of one device and report are disjoint, so the report for
D is the number of intervals covering D: a difference array (+1 at the
start, -1 after the end) and a running sum over the days of the range.

Work is one aggregate per device (its sorted active days, bounded by the
calendar) and one small aggregate per (report, day); no device-by-day grid is
ever built, and a device active every day costs no more than its day count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.measures import percent
from martflow.operators import reports

REPORT_COLUMNS = ["day_count", "wk_count", "mn_count", "new_mid_count", "silent_count",
                  "back_count", "wastage_count", "week_continuity_count", "day_continuity_count",
                  "retained_1d", "retained_2d", "retained_3d"]


def _iv(metric: str, lo: str, hi: str) -> str:
    return f"named_struct('m', '{metric}', 'lo', {lo}, 'hi', {hi})"


def _kept(array_sql: str) -> str:
    return f"filter({array_sql}, x -> x IS NOT NULL)"


_PREV = "CASE WHEN i > 0 THEN element_at(days, i) END"
_NEXT = "CASE WHEN i + 1 < size(days) THEN element_at(days, i + 2) END"
_WEEK = "trunc(a, 'week')"
_FIRST_OF_WEEK = f"(i = 0 OR trunc({_PREV}, 'week') < {_WEEK})"
_RET = "date_add(element_at(days, 1), {n})"
_FIRST_OF_MONTH = f"(i = 0 OR trunc({_PREV}, 'month') < trunc(a, 'month'))"

# Per device: the intervals (report, lo, hi) of days on which it counts; hi NULL is open.
_INTERVALS = "concat(" + ",\n".join([
    f"transform(days, a -> {_iv('day_count', 'a', 'a')})",
    _kept(f"transform(days, (a, i) -> CASE WHEN {_FIRST_OF_WEEK} "
          f"THEN {_iv('wk_count', 'a', f'date_add({_WEEK}, 6)')} END)"),
    _kept(f"transform(days, (a, i) -> CASE WHEN {_FIRST_OF_MONTH} "
          f"THEN {_iv('mn_count', 'a', 'last_day(a)')} END)"),
    f"array({_iv('new_mid_count', 'element_at(days, 1)', 'element_at(days, 1)')})",
    "array(" + _iv("silent_count", "date_add(element_at(days, 1), 7)",
                   "CASE WHEN size(days) > 1 THEN date_sub(element_at(days, 2), 1) END") + ")",
    f"transform(days, (a, i) -> {_iv('wastage_count', 'date_add(a, 7)', f'date_sub({_NEXT}, 1)')})",
    _kept(f"transform(days, (a, i) -> CASE WHEN i > 0 THEN CASE WHEN {_FIRST_OF_WEEK} "
          f"AND {_PREV} < date_sub({_WEEK}, 7) "
          f"THEN {_iv('back_count', 'a', f'date_add({_WEEK}, 6)')} END END)"),
    _kept(f"transform(days, (a, i) -> CASE WHEN {_FIRST_OF_WEEK} "
          f"AND exists(days, x -> x BETWEEN date_sub({_WEEK}, 7) AND date_sub({_WEEK}, 1)) "
          f"AND exists(days, x -> x BETWEEN date_sub({_WEEK}, 14) AND date_sub({_WEEK}, 8)) "
          f"THEN {_iv('week_continuity_count', 'a', f'date_add({_WEEK}, 6)')} END)"),
    # Runs of three days end at t; D counts for t in [D-4, D]. Consecutive ends
    # overlap, so each interval starts after the previous one's end.
    "transform(triples, (t, j) -> " + _iv(
        "day_continuity_count",
        "CASE WHEN j = 0 THEN t ELSE greatest(t, date_add(element_at(triples, j), 5)) END",
        "date_add(t, 4)") + ")",
    *[_kept(f"array(CASE WHEN array_contains(days, {_RET.format(n=n)}) "
            f"THEN {_iv(f'retained_{n}d', _RET.format(n=n), _RET.format(n=n))} END)")
      for n in (1, 2, 3)],
]) + ")"

_TRIPLES = _kept(
    "transform(days, (a, i) -> CASE WHEN i >= 2 THEN CASE WHEN element_at(days, i) = "
    "date_sub(a, 1) AND element_at(days, i - 1) = date_sub(a, 2) THEN a END END)")


def active_day_lists(device_daily: DataFrame, last: _dt.date) -> DataFrame:
    """Per device (NULL is one device): its sorted distinct active days up to ``last``."""
    return (device_daily.where(F.col("dt") <= F.lit(last))
            .groupBy("mid_id").agg(F.array_sort(F.collect_set("dt")).alias("days")))


def device_reports_range(device_daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per day D in [first, last] with every device report as of D."""
    per_device = active_day_lists(device_daily, last).select(
        "days", F.expr(_TRIPLES).alias("triples"))
    iv = per_device.select(F.explode(F.expr(_INTERVALS)).alias("iv")).select(
        F.col("iv.m").alias("m"),
        F.greatest(F.col("iv.lo"), F.lit(first)).alias("lo"),
        F.least(F.coalesce(F.col("iv.hi"), F.lit(last)), F.lit(last)).alias("hi"))
    iv = iv.where(F.col("lo") <= F.col("hi"))
    deltas = iv.select("m", F.explode(F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).alias("d")),
        F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("d")))).alias("e")) \
        .select("m", "e.day", "e.d")
    calendar = (deltas.sparkSession.range(1)
                .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
                .select(F.explode(F.array(*[F.lit(m) for m in REPORT_COLUMNS])).alias("m"),
                        "day", F.lit(0).alias("d")))
    per_day = deltas.unionByName(calendar).groupBy("m", "day").agg(F.sum("d").alias("d"))
    running = F.sum("d").over(Window.partitionBy("m").orderBy("day")
                              .rowsBetween(Window.unboundedPreceding, 0))
    counts = per_day.select("m", "day", running.alias("n")).where(F.col("day") <= F.lit(last))
    wide = counts.groupBy("day").pivot("m", REPORT_COLUMNS).agg(F.first("n"))
    return wide.select(F.col("day").alias("dt"),
                       *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                         for m in REPORT_COLUMNS])


def active_devices_history(device_daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The active-devices report for every day of [first, last]."""
    return with_flags(device_reports_range(device_daily, first, last))


def with_flags(counts: DataFrame) -> DataFrame:
    """Active devices per day with weekend and month-end flags."""
    return counts.select(
        "dt", "day_count", "wk_count", "mn_count",
        F.when(F.dayofweek("dt") == 1, "Y").otherwise("N").alias("is_weekend"),
        F.when(F.last_day("dt") == F.col("dt"), "Y").otherwise("N").alias("is_monthend"))


def _calendar(df: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dt"))


def member_summary_history(user_daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The member report for every day of [first, last] from per-user first days.

    As of D, a user is known once its first daily row is on or before D, and
    paying once its first payment day is; those are running counts. Active,
    new and new paying users are counts of that very day. Users and days are
    grouped in one pass, so the daily rows are computed once.
    """
    rows = user_daily.where(F.col("dt") <= F.lit(last))
    online, paid = F.col("login_count") > 0, F.col("payment_count") > 0
    grouped = rows.groupingSets([["user_id"], ["dt"]], "user_id", "dt").agg(
        F.grouping("user_id").alias("is_day"),
        F.min("dt").alias("seen"),
        F.min(F.when(online, F.col("dt"))).alias("login"),
        F.min(F.when(paid, F.col("dt"))).alias("pay"),
        F.count_if(online).alias("active"))

    def mark(m: str, day: str, n: Column) -> Column:
        return F.struct(F.lit(m).alias("m"), F.col(day).alias("dt"), n.cast("bigint").alias("n"))

    one = F.lit(1)
    marks = grouped.select(F.explode(
        F.when(F.col("is_day") == 1, F.array(mark("day_users", "seen", F.col("active")))).otherwise(F.array(
            mark("users", "seen", one), mark("payment_users", "pay", one),
            mark("day_new_users", "login", one), mark("day_new_payment_users", "pay", one)))).alias("e")
    ).select("e.*").where(F.col("dt").isNotNull())
    every_day = _calendar(user_daily, first, last).select(
        F.lit("day_users").alias("m"), "dt", F.lit(0).cast("bigint").alias("n"))
    filled = marks.unionByName(every_day).groupBy("dt").pivot(
        "m", ["users", "payment_users", "day_new_users", "day_new_payment_users", "day_users"]
    ).agg(F.sum("n")).na.fill(0)
    upto = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(
        "dt", "day_users", "day_new_users", "day_new_payment_users",
        F.sum("payment_users").over(upto).alias("payment_users"),
        F.sum("users").over(upto).alias("users"))
    out = out.where(F.col("dt") >= F.lit(first))
    frac = [("day_users2users", "day_users", "users"),
            ("payment_users2users", "payment_users", "users"),
            ("day_new_users2users", "day_new_users", "day_users")]
    return out.select(
        "dt", *[F.col(c).cast("bigint").alias(c) for c in
                ["day_users", "day_new_users", "day_new_payment_users", "payment_users", "users"]],
        *[F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")).alias(n)
          for n, a, b in frac])


def conversion_funnel_history(active: DataFrame, user_daily: DataFrame, first: _dt.date,
                              last: _dt.date) -> DataFrame:
    """The day funnel for every day of [first, last]; ``active`` holds (dt, day_count)."""
    users = (user_daily.where(F.col("dt").between(F.lit(first), F.lit(last)))
             .groupBy("dt").agg(
                 F.count_if(F.col("cart_count") > 0).alias("cart_u_count"),
                 F.count_if(F.col("order_count") > 0).alias("order_u_count"),
                 F.count_if(F.col("payment_count") > 0).alias("payment_u_count")))
    j = _calendar(user_daily, first, last).join(
        active.select("dt", F.col("day_count").alias("total_visitor_m_count")), "dt", "left") \
        .join(users, "dt", "left").na.fill(0)

    def pct(a: str, b: str):
        return F.try_divide(F.col(a).cast("double") * 100.0, F.col(b).cast("double"))

    return j.select(
        "dt", F.col("total_visitor_m_count").cast("bigint").alias("total_visitor_m_count"),
        F.col("cart_u_count").cast("bigint").alias("cart_u_count"),
        pct("cart_u_count", "total_visitor_m_count").alias("visitor2cart_convert_ratio"),
        F.col("order_u_count").cast("bigint").alias("order_u_count"),
        pct("order_u_count", "cart_u_count").alias("cart2order_convert_ratio"),
        F.col("payment_u_count").cast("bigint").alias("payment_u_count"),
        pct("payment_u_count", "order_u_count").alias("order2payment_convert_ratio"))


# ---------------------------------------------------------------- the other report histories


def device_histories(counts: DataFrame, first: _dt.date, last: _dt.date) -> dict[str, DataFrame]:
    """The device reports of every day of [first, last] from ``device_reports_range`` over [first - 3, last].

    The three earlier days tell the size of the cohorts whose retention the first days report.
    """
    shown = counts.where(F.col("dt").between(F.lit(first), F.lit(last)))
    week = F.trunc("dt", "week")

    def label(lo: Column, hi: Column) -> Column:
        return F.concat_ws("_", lo.cast("string"), hi.cast("string"))

    cohorts = counts.select(F.col("dt").alias("create_date"), "new_mid_count")
    retained = shown.select("dt", F.explode(F.array(*[
        F.struct(F.date_sub("dt", n).alias("create_date"), F.lit(n).cast("bigint").alias("retention_day"),
                 F.col(f"retained_{n}d").alias("retention_count")) for n in (1, 2, 3)])).alias("r")).select("dt", "r.*")
    return {
        "active_devices": with_flags(shown),
        "new_devices": shown.select("dt", F.col("dt").alias("create_date"), "new_mid_count"),
        "silent_devices": shown.select("dt", "silent_count"),
        "churned_devices": shown.select("dt", "wastage_count"),
        "device_retention": retained.join(cohorts, "create_date").select(
            "dt", "create_date", "retention_day", "retention_count", "new_mid_count",
            percent(F.col("retention_count"), F.col("new_mid_count")).alias("retention_ratio")),
        "returning_devices": shown.select("dt", label(week, F.date_add(week, 6)).alias("wk_dt"), "back_count"),
        "consecutive_weeks": shown.select("dt", label(F.date_sub(week, 14), F.date_add(week, 6)).alias("wk_dt"),
                                          F.col("week_continuity_count").alias("continuity_count")),
        "consecutive_days": shown.select("dt", label(F.date_sub("dt", 6), F.col("dt")).alias("wk_dt"),
                                         F.col("day_continuity_count").alias("continuity_count")),
    }


def _each_day(df: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``df`` within [first, last] and a row of NULLs for every day, so that no day lacks a group."""
    return df.where(F.col("dt").between(F.lit(first), F.lit(last))).unionByName(
        _calendar(df, first, last), allowMissingColumns=True)


def sales_histories(user_daily: DataFrame, sku_daily: DataFrame, sku_topic: DataFrame, orders: DataFrame,
                    first: _dt.date, last: _dt.date) -> dict[str, DataFrame]:
    """The order, payment and product reports of every day of [first, last].

    ``orders`` holds creation and payment times of the orders created on each day ``dt``, as of the end of that day.
    """
    users, skus = (_each_day(df, first, last) for df in (user_daily, sku_daily))
    waits = orders.where(F.to_date("payment_time") <= F.col("dt")).select(
        "dt", F.timestamp_diff("SECOND", F.col("create_time"), F.col("payment_time")).alias("wait_seconds"))
    paid = users.select("dt", "payment_count", "payment_amount").unionByName(
        skus.select("dt", F.col("payment_count").alias("sku_payments")), allowMissingColumns=True).unionByName(
        waits.where(F.col("dt").between(F.lit(first), F.lit(last))), allowMissingColumns=True)
    spus = sku_topic.groupBy("dt", "spu_id").agg(F.count(F.lit(1)).alias("skus"))
    return {
        "order_summary": users.groupBy("dt").agg(*reports.order_measures()),
        "payment_summary": paid.groupBy("dt").agg(*reports.payment_measures()),
        "product_counts": _calendar(sku_topic, first, last).join(spus, "dt", "left").groupBy("dt").agg(
            F.coalesce(F.sum("skus"), F.lit(0)).cast("bigint").alias("sku_num"), F.count("skus").alias("spu_num")),
        "top_refund_rate": reports.top_refund_rate(sku_topic, None),
        **{name: getattr(reports, name)(sku_daily.where(F.col("dt").between(F.lit(first), F.lit(last))), None)
           for name in ("top_sales", "top_favorited", "top_carted", "top_bad_reviews")},
    }
