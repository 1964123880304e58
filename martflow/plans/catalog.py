"""Product, coupon and campaign catalogue queries, and the job that stores them per day.

The shop's small lookup tables (brands, SPUs, categories, provinces, regions) are landed together
as ``base_lookup``, told apart by ``kind``. Like the catalogue, the coupon definitions and the
campaigns, they are copied whole every day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import month_start, shift
from martflow.operators import daily, model, reports, topics
from martflow.plans.inputs import Inputs
from martflow.plans.workspace import new_warehouse
from martflow.sources.warehouse import Warehouse

Day = str | _dt.date | None


def _lookup(src: Inputs, kind: str, day: _dt.date) -> DataFrame:
    """``id, name, parent_id`` of one lookup table as copied on D."""
    rows = src.table("base_lookup").where((F.col("kind") == kind) & (F.col("dt") == F.lit(day)))
    return rows.select("id", "name", "parent_id").distinct()


def _latest_lookup(src: Inputs, kind: str, day: _dt.date) -> DataFrame:
    """``id, name, parent_id`` of every entry seen up to D, as last copied; removed entries stay."""
    rows = src.table("base_lookup").where((F.col("kind") == kind) & (F.col("dt") <= F.lit(day)))
    return rows.groupBy("id").agg(F.max_by(F.struct("name", "parent_id"), "dt").alias("last")).select(
        "id", "last.name", "last.parent_id")


def dim_sku(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every SKU of D with the names of its brand, SPU and three category levels."""
    src = Inputs(spark, root)
    d = src.day(day)
    return model.dim_sku(
        src.table("sku_info"),
        _lookup(src, "base_trademark", d).select(F.col("id").alias("tm_id"), F.col("name").alias("tm_name")),
        _lookup(src, "spu_info", d).select("id", F.col("name").alias("spu_name")),
        _lookup(src, "base_category3", d).withColumnRenamed("parent_id", "category2_id"),
        _lookup(src, "base_category2", d).withColumnRenamed("parent_id", "category1_id"),
        _lookup(src, "base_category1", d), d)


def dim_coupon(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every coupon definition of D."""
    src = Inputs(spark, root)
    return model.dim_coupon(src.table("coupon_info"), src.day(day))


def dim_activity(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every campaign of D, one row per rule."""
    src = Inputs(spark, root)
    return model.dim_activity(src.table("activity_info"), src.day(day))


def activity_daily(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Orders and payments of each campaign on D; only orders created on D or the day before are merged."""
    src = Inputs(spark, root)
    d = src.day(day)
    return daily.activity_daily(src.orders_created(shift(d, -1), d), _links(src, d),
                                src.table("activity_info").where(F.col("dt") == F.lit(d)), d, d)


def activity_topic(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Orders and payments of each campaign on D and to date."""
    src = Inputs(spark, root)
    d = src.day(day)
    per_day = daily.activity_daily(src.merged_orders(d), _links(src, d),
                                   src.table("activity_info").where(F.col("dt") == F.lit(d)), None, d)
    return topics.activity_topic(per_day, d)


def _links(src: Inputs, day: _dt.date) -> DataFrame:
    return src.table("activity_order").where(F.col("dt") <= F.lit(day))


def brand_repurchase(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Repeat buyers per brand and top-level category over D's month to date.

    A purchase counts under the category that its SKU had on the day of sale. The category's place
    in the tree and its name are the last known ones, so renamed or removed categories lose no sale.
    """
    src = Inputs(spark, root)
    d = src.day(day)
    level1 = _latest_lookup(src, "base_category1", d).select(
        F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    level2 = _latest_lookup(src, "base_category2", d).select(
        F.col("id").alias("category2_id"), F.col("parent_id").alias("category1_id"))
    level3 = _latest_lookup(src, "base_category3", d).select(
        F.col("id").alias("category3_id"), F.col("parent_id").alias("category2_id"))
    categories = level3.join(level2, "category2_id").join(level1, "category1_id")
    return reports.brand_repurchase(src.sale_detail_daily(month_start(d), d), categories, d)


CATALOG = {
    "dim_sku": dim_sku,
    "dim_coupon": dim_coupon,
    "dim_activity": dim_activity,
    "activity_daily": activity_daily,
    "activity_topic": activity_topic,
    "brand_repurchase": brand_repurchase,
}


def store_catalog_day(spark: SparkSession, source: str, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Store each catalogue query's rows for D under ``catalog/``, replacing earlier rows for D.

    Every result comes from the landed tables, so days may be skipped, run late or run again.
    Returns ``table_name, rows``.
    """
    for name, query in CATALOG.items():
        wh.write_day(query(spark, source, day), f"catalog/{name}", day)
    return wh.row_counts([(name, f"catalog/{name}") for name in CATALOG], day)


def catalog_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Row counts of the catalogue tables stored for D."""
    return store_catalog_day(spark, root, new_warehouse(spark, "catalog"), Inputs(spark, root).day(day))
