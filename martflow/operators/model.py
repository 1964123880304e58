"""Detail layer: dimensions, transaction facts, snapshots, user history, accumulating facts.

Functions are pure ``DataFrame -> DataFrame`` with an explicit business day.
Storage (which partitions to read and rewrite) lives in ``martflow.plans``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import to_day
from martflow.schemas import OPEN_END, ORDER_MILESTONES


def _on(day: _dt.date) -> Column:
    return F.col("dt") == F.lit(day)


def _in(first: _dt.date, last: _dt.date | None) -> Column:
    """Extract days of [first, last]; without ``last`` the first alone."""
    return _on(first) if last is None else F.col("dt").between(F.lit(first), F.lit(last))


def _unique(df: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` for tables whose rows sharing those keys are identical copies.

    ``distinct`` then equals keeping one row per key, and plans as a hash
    aggregate that removes copies map-side (``dropDuplicates`` on wide text
    rows would plan a sort-based aggregate).
    """
    return df.distinct()


# ---------------------------------------------------------------- day facts, for D or for each day from D to ``last``


def fact_order_detail(lines: DataFrame, orders: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    """Order lines of D with their order's province and ``order_price * sku_num``.

    Lines whose order has no row in D's order extract are dropped.
    """
    ln = _unique(lines.where(_in(day, last)), "id")
    od = _unique(orders.where(_in(day, last)), "id").select(
        "dt", F.col("id").alias("order_id"), "province_id")
    return ln.join(od, ["dt", "order_id"]).select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num",
        "create_time", "province_id",
        (F.col("order_price") * F.col("sku_num")).cast("decimal(16,2)").alias("total_amount"),
        "dt")


def fact_payment(payments: DataFrame, orders: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    """Payments of D with the paid order's province; payments without that day's order drop."""
    pay = payments.where(_in(day, last))  # payment ids are unique
    od = _unique(orders.where(_in(day, last)), "id").select(
        "dt", F.col("id").alias("order_id"), "province_id")
    return pay.join(od, ["dt", "order_id"]).select(
        "id", "out_trade_no", "order_id", "user_id", "alipay_trade_no",
        F.col("total_amount").alias("payment_amount"), "subject", "payment_type",
        "payment_time", "province_id", "dt")


def fact_refund(refunds: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    return refunds.where(_in(day, last)).select(  # refund ids are unique
        "id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
        "refund_reason_type", "create_time", "dt")


def fact_review(reviews: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    """Reviews of D without their text."""
    return reviews.where(_in(day, last)).select(  # review ids are unique
        "id", "user_id", "sku_id", "spu_id", "order_id", "appraise", "create_time", "dt")


def fact_cart_snapshot(carts: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    """Every cart row as of D. A periodic snapshot: never sum it across days."""
    return carts.where(_in(day, last)).select(
        "id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name", "create_time",
        "operate_time", "is_ordered", "order_time", "dt")


def fact_favorite_snapshot(favors: DataFrame, day: _dt.date, last: _dt.date | None = None) -> DataFrame:
    """Every favourite as of D, cancelled ones included."""
    return favors.where(_in(day, last)).select(
        "id", "user_id", "sku_id", "spu_id", "is_cancel", "create_time", "cancel_time", "dt")


# ---------------------------------------------------------------- user history (SCD2)

USER_COLUMNS = ["id", "name", "birthday", "gender", "email", "user_level", "create_time",
                "operate_time"]


def user_history(users: DataFrame, day: _dt.date) -> DataFrame:
    """Every version of every user as of D, built in one pass.

    Each extract row opens a version on its ``dt``; it ends the day before
    the user's next row, the last one on 9999-12-31. The window is per user,
    so its size is the user's number of changes, not the table's.
    """
    rows = _unique(users.where(F.col("dt") <= F.lit(day)), "id", "dt")
    nxt = F.lead("dt").over(Window.partitionBy("id").orderBy("dt"))
    return rows.select(
        *USER_COLUMNS, F.col("dt").alias("start_date"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(to_day(OPEN_END))).alias("end_date"))


def user_history_days(history: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The history as of each day ``dt`` of [first, last], from the one as of ``last``.

    A day's history holds the versions opened by then; those that ended on it or later were still open.
    """
    since = F.greatest(F.col("start_date"), F.lit(first))
    return history.where(F.col("start_date") <= F.lit(last)).select(
        "*", F.explode(F.sequence(since, F.lit(last))).alias("dt")).withColumn(
        "end_date", F.when(F.col("end_date") >= F.col("dt"), F.lit(to_day(OPEN_END))).otherwise(F.col("end_date")))


def fold_user_history(prev: DataFrame, changes: DataFrame, day: _dt.date) -> DataFrame:
    """History as of D from the history as of D-1 and D's user extract.

    A changed user's open version closes on D-1 and a new one opens on D;
    attributes are not compared, so a no-op change still adds a version.
    """
    new = _unique(changes.where(_on(day)), "id").select(
        *USER_COLUMNS, F.lit(day).alias("start_date"), F.lit(to_day(OPEN_END)).alias("end_date"))
    keys = new.select(F.col("id").alias("changed_id"))
    old = prev.join(keys, prev["id"] == keys["changed_id"], "left")
    closing = F.col("changed_id").isNotNull() & (F.col("end_date") == F.lit(to_day(OPEN_END)))
    old = old.select(*USER_COLUMNS, "start_date",
                     F.when(closing, F.lit(day - _dt.timedelta(days=1)))
                     .otherwise(F.col("end_date")).alias("end_date"))
    return old.unionByName(new)


# ---------------------------------------------------------------- accumulating facts

COUPON_USE_COLUMNS = ["coupon_id", "user_id", "order_id", "coupon_status", "get_time",
                      "using_time", "used_time"]


def _latest_non_null(cols: list[str], order: str) -> list[Column]:
    """For each column, its value from the row with the greatest ``order`` where it is not NULL."""
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]


def merge_coupon_use(coupon_use: DataFrame, day: _dt.date) -> DataFrame:
    """Each claim's latest known state as of D (closed form over every extract day <= D).

    ``part_date`` is the date of the merged ``get_time``.
    """
    rows = coupon_use.where(F.col("dt") <= F.lit(day))
    merged = rows.groupBy("id").agg(*_latest_non_null(COUPON_USE_COLUMNS, "dt"))
    return merged.select("id", *COUPON_USE_COLUMNS, F.to_date("get_time").alias("part_date"))


def fold_coupon_use(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Keyed merge: in each column the new value wins unless it is NULL.

    ``old`` holds the accumulated rows of the touched partitions, ``changes``
    the day's extract (one row per claim). Old rows without a change survive.
    """
    new = _unique(changes, "id").select("id", *COUPON_USE_COLUMNS)
    j = old.alias("o").join(new.alias("n"), "id", "full")
    merged = j.select("id", *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c)
                              for c in COUPON_USE_COLUMNS])
    return merged.select("id", *COUPON_USE_COLUMNS, F.to_date("get_time").alias("part_date"))


MILESTONES = [name for _, name in ORDER_MILESTONES]


def order_milestones(status_log: DataFrame) -> DataFrame:
    """Per order and extract day, the latest time of each status reached that day.

    A status written twice gives the later time; unknown codes are ignored.
    """
    aggs = [F.max(F.when(F.col("order_status") == code, F.col("operate_time"))).alias(name)
            for code, name in ORDER_MILESTONES]
    return status_log.groupBy("dt", "order_id").agg(*aggs)


ORDER_ATTRIBUTES = ["order_status", "user_id", "out_trade_no", "province_id",
                    "final_total_amount", "benefit_reduce_amount", "original_total_amount",
                    "feight_fee"]
ORDER_FACT_COLUMNS = ["id", *ORDER_ATTRIBUTES, *MILESTONES, "part_date"]


def order_changes(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per order and qualifying day (an order row and status rows on the same extract day):
    the order's attributes and that day's milestones, plus its own creation time."""
    ms = order_milestones(status_log)
    od = _unique(orders, "dt", "id").select(
        "dt", "id", *ORDER_ATTRIBUTES, F.col("create_time").alias("order_create_time"))
    return od.join(ms.withColumnRenamed("order_id", "id"), ["dt", "id"])


def merge_orders(orders: DataFrame, status_log: DataFrame, day: _dt.date) -> DataFrame:
    """Each order's latest state and six milestone times as of D (closed form).

    ``part_date`` is the date of the merged creation milestone, or of the
    order row's own creation time when no creation status was ever seen.
    """
    ch = order_changes(orders.where(F.col("dt") <= F.lit(day)),
                       status_log.where(F.col("dt") <= F.lit(day)))
    merged = ch.groupBy("id").agg(
        *_latest_non_null(ORDER_ATTRIBUTES + MILESTONES, "dt"),
        F.max_by("order_create_time", "dt").alias("order_create_time"))
    return merged.select(
        "id", *ORDER_ATTRIBUTES, *MILESTONES,
        F.to_date(F.coalesce(F.col("create_time"), F.col("order_create_time"))).alias("part_date"))


def orders_on_creation_day(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Creation and payment time of every order as they stood at the end of its creation day ``dt``.

    The merged fact may already hold later changes of these orders. Here an order's state after each of its
    change days lasts until the next one, and the state that covers the creation day counts.
    """
    changes = Window.partitionBy("id").orderBy("dt")
    state = order_changes(orders, status_log).select(
        "dt", F.lead("dt").over(changes).alias("next"),
        *[F.last(c, ignorenulls=True).over(changes).alias(c) for c in ("create_time", "payment_time")])
    created = F.to_date("create_time")
    return state.where((F.col("dt") <= created) & (F.col("next").isNull() | (F.col("next") > created))).select(
        "create_time", "payment_time", created.alias("dt"))


def fold_orders(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Keyed merge of the accumulated orders of touched partitions with one day's changes."""
    cols = ORDER_ATTRIBUTES + MILESTONES
    new = changes.select("id", *cols, "order_create_time")
    j = old.alias("o").join(new.alias("n"), "id", "full")
    merged = j.select("id", *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in cols],
                      F.col("o.part_date").alias("old_part"), F.col("n.order_create_time"))
    part = F.coalesce(F.to_date("create_time"), F.col("old_part"), F.to_date("order_create_time"))
    return merged.select("id", *cols, part.alias("part_date"))


def displaced_orders(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders that do not lie in the partition of their own row's creation time, with the partition that holds them."""
    home = changes.select("id", F.to_date("order_create_time").alias("home")).distinct()
    return merged.join(home, "id").where(~F.col("part_date").eqNullSafe(F.col("home"))).select("id", "part_date").distinct()


# ---------------------------------------------------------------- dimensions


def dim_sku(skus: DataFrame, brands: DataFrame, spus: DataFrame, category3: DataFrame,
            category2: DataFrame, category1: DataFrame, day: _dt.date) -> DataFrame:
    """The product snowflake flattened: SKU columns plus brand, SPU and three category levels.

    The category path starts at the SKU's own ``category3_id``. A SKU missing
    any parent is dropped. The lookup tables are small and bounded by the
    catalogue; Spark's size-checked broadcast picks the join strategy.
    """
    s = _unique(skus.where(_on(day)), "id")
    c3 = category3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"),
                          "category2_id")
    c2 = category2.select(F.col("id").alias("category2_id"), F.col("name").alias("category2_name"),
                          "category1_id")
    c1 = category1.select(F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    b = brands.select("tm_id", "tm_name")
    sp = spus.select(F.col("id").alias("spu_id"), "spu_name")
    out = s.join(sp, "spu_id").join(b, "tm_id").join(c3, "category3_id").join(c2, "category2_id") \
        .join(c1, "category1_id")
    return out.select(
        "id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "tm_name",
        "category3_id", "category2_id", "category1_id", "category3_name", "category2_name",
        "category1_name", "spu_name", "create_time", F.lit(day).alias("dt"))


def dim_coupon(coupons: DataFrame, day: _dt.date) -> DataFrame:
    """Daily snapshot of every coupon definition."""
    return _unique(coupons.where(_on(day)), "id")


def dim_activity(activities: DataFrame, day: _dt.date) -> DataFrame:
    """One row per rule of a campaign's ``rules``; without rules it keeps one row with NULL rule columns."""
    a = _unique(activities.where(_on(day)), "id")
    rule = F.explode_outer(F.filter("rules", lambda r: r.isNotNull())).alias("rule")
    return a.select("*", rule).select(
        "id", "activity_name", "activity_type", "start_time", "end_time", "create_time", "rule.condition_amount",
        "rule.condition_num", "rule.benefit_amount", "rule.benefit_discount", "rule.benefit_level", "dt")


def dim_province(provinces: DataFrame, regions: DataFrame) -> DataFrame:
    """Provinces with their region's name; provinces of an unknown region are dropped."""
    r = regions.select(F.col("id").alias("region_id"), "region_name").dropDuplicates(["region_id"])
    return provinces.join(r, "region_id").select(
        "id", "name", "area_code", "iso_code", "region_id", "region_name")
