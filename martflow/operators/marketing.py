"""What campaigns bring, and how sales split by province, category and brand."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.measures import ratio
from martflow.operators import events, logs

MONEY = "decimal(38,2)"
SHOWN, CLICKED = "1", "2"


def advert_counts(lines: DataFrame) -> DataFrame:
    """``activity, shown_count, clicked_count`` from log lines; a text landed more than once counts once.

    Only lines that can name a campaign are compared with each other: the key stands in their text, unless it is
    written with escapes.
    """
    line = F.col("line")
    named = lines.where(line.contains("activityId") | line.contains("\\u")).select("line").distinct()
    adverts = events.event_table(logs.explode_events(named.withColumn("dt", F.lit(None).cast("date"))), "ad")
    return adverts.groupBy(F.col("activityId").alias("activity")).agg(
        F.count_if(F.col("action") == SHOWN).alias("shown_count"), F.count_if(F.col("action") == CLICKED).alias("clicked_count"))


def campaign_performance(activities: DataFrame, adverts: DataFrame, links: DataFrame, orders: DataFrame, day: _dt.date) -> DataFrame:
    """Every campaign of D with its adverts and the orders it brought; sums cover paid orders only.

    ``adverts`` come from ``advert_counts``, ``links`` name the campaigns of orders, and ``orders`` are merged orders.
    """
    paid = F.col("payment_time").isNotNull()
    brought = links.select("order_id", "activity_id").distinct().join(orders.withColumnRenamed("id", "order_id"), "order_id")
    sales = brought.groupBy(F.col("activity_id").alias("id")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(paid).alias("paid_count"),
        F.sum(F.when(paid, F.col("final_total_amount"))).alias("paid_amount"),
        F.sum(F.when(paid, F.col("benefit_reduce_amount"))).alias("discount_amount"))
    rows = activities.where(F.col("dt") == F.lit(day)).select("id", "activity_name", F.col("id").cast("string").alias("activity")).distinct()

    def total(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return rows.join(adverts, "activity", "left").join(sales, "id", "left").select(
        "id", "activity_name", total("shown_count", "bigint"), total("clicked_count", "bigint"),
        ratio(F.col("clicked_count"), F.col("shown_count")).alias("click_rate"),
        total("order_count", "bigint"), total("paid_count", "bigint"), total("paid_amount", MONEY), total("discount_amount", MONEY),
        F.lit(day).alias("dt"))


def catalogue_paths(skus: DataFrame, lookup: DataFrame) -> DataFrame:
    """``dt, sku_id, category1_id, tm_id`` of every SKU and day whose brand, SPU and three category levels are all known that day."""
    def known(kind: str, name: str, parent: str | None = None) -> DataFrame:
        ids = [F.col("id").alias(name), *([F.col("parent_id").alias(parent)] if parent else [])]
        return lookup.where(F.col("kind") == kind).select("dt", *ids).distinct()

    paths = skus.select("dt", F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id").distinct()
    for parents in (known("spu_info", "spu_id"), known("base_trademark", "tm_id"), known("base_category3", "category3_id", "category2_id"),
                    known("base_category2", "category2_id", "category1_id"), known("base_category1", "category1_id")):
        paths = paths.join(parents, ["dt", parents.columns[1]])
    return paths.select("dt", "sku_id", "category1_id", "tm_id")


def sales_cube(lines: DataFrame, paths: DataFrame, day: _dt.date) -> DataFrame:
    """Orders, buyers, units and amount of order lines by province, top-level category and brand, with all subtotals.

    ``by_...`` tells a subtotal from rows whose value is unknown. The lines of an order that share all three values are
    added up first, so the eight groupings multiply fewer rows.
    """
    split = {"by_province": "province_id", "by_category": "category1_id", "by_brand": "tm_id"}
    sold = lines.join(paths, ["dt", "sku_id"]).groupBy(*split.values(), "order_id", "user_id").agg(
        F.sum("sku_num").alias("units"), F.sum("total_amount").alias("amount"))
    cube = sold.cube(*split.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in split.items()],
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("buyer_count"),
        F.sum("units").cast("bigint").alias("sku_num"), F.sum("amount").cast(MONEY).alias("total_amount"))
    return cube.select(*split, *split.values(), "order_count", "buyer_count", "sku_num", "total_amount", F.lit(day).alias("dt"))
