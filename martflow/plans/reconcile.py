"""Rows that the daily chain loses because a matching row is missing."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans import catalog, queries
from martflow.plans.inputs import Inputs
from martflow.plans.workspace import new_warehouse
from martflow.sources.warehouse import Warehouse

CHECKS = ["fact_order_detail", "fact_payment", "merge_orders", "sale_detail_daily", "dim_sku"]


def checked_rows(spark: SparkSession, source: str, day: _dt.date) -> DataFrame:
    """``check_name, id, lost`` for every input row of D of the queries that need a matching row."""
    src = Inputs(spark, source)

    def of_day(name: str, *columns: str) -> DataFrame:
        return src.table(name).where(F.col("dt") == F.lit(day)).select(*columns).distinct()

    def check(name: str, rows: DataFrame, kept: DataFrame, *keys: str) -> DataFrame:
        marked = rows.join(kept.select(*keys).distinct().withColumn("kept", F.lit(True)), list(keys), "left")
        return marked.groupBy("id").agg(F.max("kept").alias("kept")).select(
            F.lit(name).alias("check_name"), "id", F.col("kept").isNull().alias("lost"))

    logged = of_day("order_status_log", "order_id").withColumnRenamed("order_id", "id")
    return reduce(DataFrame.unionByName, [
        check("fact_order_detail", of_day("order_detail", "id"), queries.fact_order_detail(spark, source, day), "id"),
        check("fact_payment", of_day("payment_info", "id"), queries.fact_payment(spark, source, day), "id"),
        check("merge_orders", of_day("order_info", "id"), logged, "id"),
        check("sale_detail_daily", of_day("order_detail", "id", "user_id", "sku_id"),
              queries.sale_detail_daily(spark, source, day), "user_id", "sku_id"),
        check("dim_sku", of_day("sku_info", "id"), catalog.dim_sku(spark, source, day), "id")])


def store_lost_rows(spark: SparkSession, source: str, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Store the lost rows of D in ``quarantine/lost_rows`` and count them per check; a rerun replaces them."""
    rows = wh.stage(checked_rows(spark, source, day), "checked_rows", day)
    wh.write_day(rows.where("lost").select("check_name", "id"), "quarantine/lost_rows", day)

    def counts(name: str) -> Column:
        mine = F.col("check_name") == name
        return F.struct(F.lit(name).alias("check_name"), F.count_if(mine).alias("input_rows"),
                        F.count_if(mine & F.col("lost")).alias("lost_rows"))

    return rows.agg(F.array(*map(counts, CHECKS)).alias("checks")).select(F.inline("checks")).withColumn("dt", F.lit(day))


def reconcile_day(spark: SparkSession, root: str, day: str | _dt.date | None = None) -> DataFrame:
    """Per check, the rows of D that went in and those that were lost."""
    return store_lost_rows(spark, root, new_warehouse(spark, "reconcile"), Inputs(spark, root).day(day))
