"""Daily summaries: one row per entity and day.

Every function works on a range of days at once and groups by ``(dt, key)``,
so a backfill of many days is one job. Sources are unioned as measure sets
and aggregated once (partial aggregation happens before the shuffle), rather
than joined pairwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.functions.text import strip_control
from martflow.schemas import APPRAISE_CODES, COMMON_COLUMNS, DEVICE_ATTRIBUTES

MONEY = "decimal(38,2)"


def _days(df: DataFrame, first: _dt.date | None, last: _dt.date) -> DataFrame:
    """Rows with ``first <= dt <= last``; ``first = None`` means all days up to ``last``."""
    if first is None:
        return df.where(F.col("dt") <= F.lit(last))
    return df.where(F.col("dt").between(F.lit(first), F.lit(last)))


def _created_on_dt(ts: str) -> Column:
    return F.to_date(F.col(ts)) == F.col("dt")


def _sum_measures(parts: list[DataFrame], keys: list[str],
                  measures: dict[str, str]) -> DataFrame:
    """Union measure sets and sum them per key; absent measures are 0."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()]
    return union.groupBy(*keys).agg(*aggs)


def device_daily(launches: DataFrame) -> DataFrame:
    """Per device and day: each attribute's distinct values sorted and joined by '|', and launches.

    NULL ``mid_id`` is one device. ``collect_set`` is combined map-side, so a
    busy device ships one partial set per task, not its rows.
    """
    attrs = [F.concat_ws("|", F.array_sort(F.collect_set(c))).alias(c) for c in DEVICE_ATTRIBUTES]
    return (launches.groupBy("dt", "mid_id")
            .agg(*attrs, F.count(F.lit(1)).alias("login_count"))
            .select(*COMMON_COLUMNS, "login_count", "dt"))


def launch_user_id(c: Column) -> Column:
    """A launch's user id as bigint when, trimmed, it is a decimal integer; else NULL."""
    t = strip_control(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def user_daily(launches: DataFrame, carts: DataFrame, orders: DataFrame, payments: DataFrame,
               first: _dt.date, last: _dt.date) -> DataFrame:
    """Per user and day: launches, carts, orders and payments with amounts (0 when absent).

    ``launches`` are parsed launch rows of the days; carts and orders count on
    the day they were created, payments on their extract day.
    """
    lp = (launches.select(launch_user_id(F.col("user_id")).alias("user_id"), "dt")
          .where(F.col("user_id").isNotNull())
          .select("dt", "user_id", F.lit(1).alias("login_count")))
    cp = (_days(carts, first, last).where(_created_on_dt("create_time"))
          .select("dt", "user_id", F.lit(1).alias("cart_count"),
                  (F.col("cart_price") * F.col("sku_num")).alias("cart_amount")))
    op = (_days(orders, first, last).where(_created_on_dt("create_time"))
          .select("dt", "user_id", F.lit(1).alias("order_count"),
                  F.col("final_total_amount").alias("order_amount")))
    pp = (_days(payments, first, last)
          .select("dt", "user_id", F.lit(1).alias("payment_count"),
                  F.col("total_amount").alias("payment_amount")))
    measures = {"login_count": "bigint", "cart_count": "bigint", "cart_amount": MONEY,
                "order_count": "bigint", "order_amount": MONEY,
                "payment_count": "bigint", "payment_amount": MONEY}
    out = _sum_measures([lp, cp, op, pp], ["dt", "user_id"], measures)
    return out.select("user_id", *measures, "dt")


def unique_lines(lines: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Order lines of the days, a line id extracted twice counted once.

    Lines sharing an id are identical copies, so ``distinct`` removes them with
    a hash aggregate (copies meet map-side before the shuffle).
    """
    return _days(lines, first, last).distinct()


SKU_MEASURES = {
    "order_count": "bigint", "order_num": "bigint", "order_amount": MONEY,
    "payment_count": "bigint", "payment_num": "bigint", "payment_amount": MONEY,
    "refund_count": "bigint", "refund_num": "bigint", "refund_amount": MONEY,
    "cart_count": "bigint", "cart_num": "bigint",
    "favor_count": "bigint",
    "appraise_good_count": "bigint", "appraise_mid_count": "bigint",
    "appraise_bad_count": "bigint", "appraise_default_count": "bigint",
}


def paid_lines(lines: DataFrame, orders: DataFrame, payments: DataFrame,
               first: _dt.date, last: _dt.date, lookback_days: int = 1) -> DataFrame:
    """Lines paid on each day P in range: the line's day and its order's creation day both
    lie in [P - lookback_days, P], and the order has a payment extracted on P.

    Output ``dt`` is the payment day.
    """
    lo = None if first is None else shift(first, -lookback_days)
    paid = _days(payments, first, last).select("order_id", F.col("dt").alias("pay_dt")).distinct()
    created = (_days(orders, lo, last).groupBy(F.col("id").alias("order_id"))
               .agg(F.min(F.to_date("create_time")).alias("created")))
    paid = paid.join(created, "order_id").where(
        F.col("created").between(F.date_sub("pay_dt", lookback_days), F.col("pay_dt")))
    return (unique_lines(lines, lo, last).join(paid, "order_id")
            .where(F.col("dt").between(F.date_sub("pay_dt", lookback_days), F.col("pay_dt")))
            .drop("dt").withColumnRenamed("pay_dt", "dt"))


def sku_daily(lines: DataFrame, orders: DataFrame, payments: DataFrame, refunds: DataFrame,
              carts: DataFrame, favors: DataFrame, reviews: DataFrame,
              first: _dt.date, last: _dt.date, lookback_days: int = 1) -> DataFrame:
    """Per SKU and day: ordered, paid and refunded lines, carts, favourites and review grades."""
    amount = F.col("order_price") * F.col("sku_num")
    ordered = unique_lines(lines, first, last).select(
        "dt", "sku_id", F.lit(1).alias("order_count"), F.col("sku_num").alias("order_num"),
        amount.alias("order_amount"))
    paid = paid_lines(lines, orders, payments, first, last, lookback_days).select(
        "dt", "sku_id", F.lit(1).alias("payment_count"), F.col("sku_num").alias("payment_num"),
        amount.alias("payment_amount"))
    refunded = _days(refunds, first, last).select(
        "dt", "sku_id", F.lit(1).alias("refund_count"), "refund_num", "refund_amount")
    carted = _days(carts, first, last).where(_created_on_dt("create_time")).select(
        "dt", "sku_id", F.lit(1).alias("cart_count"), F.col("sku_num").alias("cart_num"))
    favored = _days(favors, first, last).where(_created_on_dt("create_time")).select(
        "dt", "sku_id", F.lit(1).alias("favor_count"))
    graded = _days(reviews, first, last).select(
        "dt", "sku_id",
        *[F.when(F.col("appraise") == code, 1).otherwise(0).alias(name)
          for code, name in APPRAISE_CODES])
    out = _sum_measures([ordered, paid, refunded, carted, favored, graded],
                        ["dt", "sku_id"], SKU_MEASURES)
    return out.select("sku_id", *SKU_MEASURES, "dt")


def coupon_daily(coupon_use: DataFrame, first: _dt.date, last: _dt.date,
                 literal: bool = False) -> DataFrame:
    """Per coupon and day: distinct claims claimed, applied and used that day.

    The day's extract holds every claim with any milestone on that day, so a
    claim taken earlier and used today counts as used. ``literal`` counts only
    claims taken that day, as the original summary (which read the claim-day
    partition) did.
    """
    claims = _days(coupon_use, first, last).distinct()  # rows sharing (dt, id) are copies
    if literal:
        claims = claims.where(F.to_date("get_time") == F.col("dt"))

    def on_day(ts: str) -> Column:
        return F.coalesce(F.count_if(F.to_date(ts) == F.col("dt")), F.lit(0)).cast("bigint")

    return (claims.groupBy("dt", "coupon_id")
            .agg(on_day("get_time").alias("get_count"),
                 on_day("using_time").alias("using_count"),
                 on_day("used_time").alias("used_count"))
            .select("coupon_id", "get_count", "using_count", "used_count", "dt"))


def sale_detail_daily(lines: DataFrame, user_versions: DataFrame, skus: DataFrame,
                      first: _dt.date, last: _dt.date) -> DataFrame:
    """Per user, SKU and day: units, lines and amount, with user and product attributes.

    Aggregates before joining. The user version must be valid on the day;
    the SKU must be listed in that day's catalogue. Pairs without either are dropped.
    """
    bought = (unique_lines(lines, first, last)
              .groupBy("dt", "user_id", "sku_id")
              .agg(F.sum("sku_num").cast("bigint").alias("sku_num"),
                   F.count(F.lit(1)).alias("order_count"),
                   F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY).alias("order_amount")))
    users = user_versions.select(
        F.col("id").alias("user_id"), "start_date", "end_date", "birthday",
        F.col("gender").alias("user_gender"), "user_level")
    with_user = bought.join(users, "user_id").where(
        F.col("dt").between(F.col("start_date"), F.col("end_date")))
    catalogue = _days(skus, first, last).select(
        "dt", F.col("id").alias("sku_id"), F.col("price").alias("sku_price"), "sku_name",
        F.col("tm_id").alias("sku_tm_id"), F.col("category3_id").alias("sku_category3_id"),
        "spu_id").distinct()  # catalogue rows sharing (dt, id) are copies
    out = with_user.join(catalogue, ["dt", "sku_id"])
    return out.select(
        "user_id", "sku_id", "user_gender", "user_level",
        (F.months_between(F.col("dt"), F.col("birthday"), False) / 12).alias("user_age"),
        "sku_price", "sku_name", "sku_tm_id", "sku_category3_id", "spu_id",
        "sku_num", "order_count", "order_amount", "dt")


def activity_daily(orders: DataFrame, activity_orders: DataFrame, activities: DataFrame,
                   first: _dt.date | None, last: _dt.date) -> DataFrame:
    """Per campaign and day D: campaign orders created on D, and those created on D-1 or D
    that were paid on D. A campaign has a row on D when it has an order created on D-1 or D.

    ``orders`` is the accumulated order fact (creation and payment times);
    ``activity_orders`` links orders to campaigns; ``activities`` holds the
    campaigns of one day. Each order emits at most three day events, so any
    range of days is one aggregate.
    """
    links = activity_orders.select("order_id", "activity_id").distinct()
    linked = orders.join(links, orders["id"] == links["order_id"])
    cday, pday = F.to_date("create_time"), F.to_date("payment_time")
    paid_in_time = F.when(F.datediff(pday, cday).between(0, 1), pday)
    events = linked.select("activity_id", F.explode(F.array(
        F.struct(cday.alias("dt"), F.lit(1).alias("o"), F.lit(0).alias("p")),
        F.struct(F.date_add(cday, 1).alias("dt"), F.lit(0).alias("o"), F.lit(0).alias("p")),
        F.struct(paid_in_time.alias("dt"), F.lit(0).alias("o"), F.lit(1).alias("p")))).alias("e"))
    events = _days(events.select("activity_id", "e.dt", "e.o", "e.p"), first, last)
    counts = events.groupBy("dt", "activity_id").agg(
        F.sum("o").cast("bigint").alias("order_count"),
        F.sum("p").cast("bigint").alias("payment_count"))
    campaigns = activities.select(
        F.col("id").alias("activity_id"), "activity_name", "activity_type", "start_time",
        "end_time", "create_time").distinct()
    return counts.join(campaigns, "activity_id").select(
        F.col("activity_id").alias("id"), "activity_name", "activity_type", "start_time",
        "end_time", "create_time", "order_count", "payment_count", "dt")
