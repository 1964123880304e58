"""How customers buy: cart prices before an order, waits until payment, and returns for another order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of the quantile sketches. At 4096 the rank of an answer is off by less than 0.1 %.
SKETCH_K = 4096


def cart_price_at_order(lines: DataFrame, carts: DataFrame) -> DataFrame:
    """Each order line with the buyer's latest cart state of the SKU that is not later than the line.

    Lines and cart states of a user and SKU are sorted together, states first at equal times, and every line takes the
    last state above it: one shuffle, and no pairs of lines and states. Of states with equal times the greater cart id
    counts, then the later extract. Lines without an earlier state keep NULLs.
    """
    line = F.struct("id", "order_id", "order_price", "create_time")
    state = F.struct(F.col("id").alias("cart_id"), F.col("t").alias("cart_time"), "cart_price", F.col("sku_num").alias("cart_num"))
    ordered = lines.select("id", "order_id", "user_id", "sku_id", "order_price", "create_time").distinct().select(
        "user_id", "sku_id", F.col("create_time").alias("t"), F.lit(1).alias("is_line"), line.alias("line"))
    seen = carts.withColumn("t", F.coalesce("operate_time", "create_time")).select(
        "user_id", "sku_id", "t", F.lit(0).alias("is_line"), "dt", state.alias("cart"))
    before = Window.partitionBy("user_id", "sku_id").orderBy("t", "is_line", "cart.cart_id", "dt").rowsBetween(
        Window.unboundedPreceding, 0)
    matched = ordered.unionByName(seen, allowMissingColumns=True).withColumn("cart", F.last("cart", ignorenulls=True).over(before))
    return matched.where("is_line = 1").select(
        "line.id", "line.order_id", "user_id", "sku_id", "line.order_price", "line.create_time", "cart.*",
        (F.col("line.order_price") - F.col("cart.cart_price")).alias("price_change"))


def daily_delay_sketches(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day with payments, their number and a quantile sketch of the minutes between order and payment.

    A payment belongs to the order extracted on the same day; payments without it are left out.
    """
    made = orders.select("dt", F.col("id").alias("order_id"), "create_time").distinct()
    minutes = F.timestamp_diff("MICROSECOND", F.col("create_time"), F.col("payment_time")) / 60e6
    return payments.join(made, ["dt", "order_id"]).groupBy("dt").agg(
        F.count(F.lit(1)).alias("payments"), F.kll_sketch_agg_double(minutes, SKETCH_K).alias("sketch"))


def payment_delay_percentiles(sketches: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Median, 90th and 99th percentile of the delays of every day of [first, last] and of the whole range, from sketches alone."""
    def quantile(p: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(f"p{round(p * 100)}_minutes")

    days = sketches.where(F.col("dt").between(F.lit(first), F.lit(last)))
    spans = days.select(F.col("dt").alias("first_day"), F.col("dt").alias("last_day"), "payments", "sketch")
    if first < last:
        whole = days.groupBy(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")).agg(
            F.sum("payments").alias("payments"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
        spans = spans.unionByName(whole)
    return spans.select("first_day", "last_day", "payments", *[quantile(p) for p in (0.5, 0.9, 0.99)])


def repeat_purchase_curve(orders: DataFrame, day: _dt.date) -> DataFrame:
    """Share of customers who have not ordered again, by days since their first order, as of D.

    Customers with one order count as at risk until D and then leave, so recent ones don't lower the curve. Only one row
    per span, of which there are no more than days, meets in the final windows.
    """
    placed = orders.where(F.col("dt") <= F.lit(day)).groupBy("id").agg(F.min_by(F.struct("user_id", "create_time"), "dt").alias("o"))
    dates = placed.select("o.user_id", F.to_date("o.create_time").alias("date")).where(F.col("date") <= F.lit(day))
    by_date = Window.partitionBy("user_id").orderBy("date")
    firsts = dates.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("orders")).select(
        "date", F.row_number().over(by_date).alias("nth"),
        F.when(F.col("orders") > 1, F.col("date")).otherwise(F.lead("date").over(by_date)).alias("again")).where("nth = 1")
    spans = firsts.groupBy(F.datediff(F.coalesce("again", F.lit(day)), "date").cast("bigint").alias("day")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("again").alias("returned"))
    days = spans.agg(F.max("day").alias("longest")).where("longest IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), "longest")).alias("day"))
    later, upto = Window.orderBy(F.desc("day")), Window.orderBy("day")
    at_risk = days.join(spans, "day", "left").select(
        "day", F.sum("customers").over(later).alias("at_risk"), F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"))
    return at_risk.select("day", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(upto).alias("not_returned_share"),
                          F.lit(day).alias("dt"))
