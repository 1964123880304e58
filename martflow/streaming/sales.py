"""Paid sales per day and province, kept current from the payment and order streams.

A payment counts once the order of the same day is there, and either may come first, by any delay. So instead of
keeping unmatched rows in a state store without end, every batch lands its rows in a table split by day, and the
totals of just the days it touched are computed again and replaced. A batch that is run again after a stop replaces
its own rows and the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.plans.workspace import new_warehouse
from martflow.schemas import SHOP_TABLES
from martflow.sources.tables import read_input
from martflow.sources.warehouse import Warehouse
from martflow.streaming.ingest import drain, stream_path

LANDED, TOTALS = "live/sales_rows", "live/province_sales"
ROWS = "kind string, id long, order_id long, province_id long, amount decimal(16,2), dt date, batch long"
TOTAL_COLUMNS = "province_id long, payment_count long, payment_amount decimal(38,2), dt date"


def sales_rows(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments and orders in one layout, for batches and streams alike."""
    paid = payments.select(F.lit("payment").alias("kind"), "id", "order_id", F.lit(None).cast("long").alias("province_id"),
                           F.col("total_amount").alias("amount"), "dt")
    ordered = orders.select(F.lit("order").alias("kind"), "id", F.col("id").alias("order_id"), "province_id",
                            F.lit(None).cast("decimal(16,2)").alias("amount"), "dt")
    return paid.unionByName(ordered)


def province_totals(rows: DataFrame) -> DataFrame:
    """Payments per day and province of the order of that day; NULL provinces are one group. Repeated rows count once."""
    rows = rows.select("kind", "id", "order_id", "province_id", "amount", "dt").distinct()
    ordered = rows.where("kind = 'order'").select("dt", "order_id", "province_id")
    paid = rows.where("kind = 'payment'").select("dt", "order_id", "amount")
    return paid.join(ordered, ["dt", "order_id"]).groupBy("dt", "province_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(38,2)").alias("payment_amount"))


def update_totals(wh: Warehouse, batch: DataFrame, number: int) -> None:
    """Land a batch and replace the totals of the days it touches."""
    (batch.withColumn("batch", F.lit(number)).hint("rebalance", "dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").parquet(wh.path(LANDED)))
    days = sorted(r.dt for r in batch.select("dt").distinct().collect())
    if days:
        wh.write_days(province_totals(wh.read_dates(LANDED, days, schema=ROWS)), TOTALS)


def start_sales(payments: DataFrame, orders: DataFrame, wh: Warehouse, available_now: bool = True) -> StreamingQuery:
    """Keep ``live/province_sales`` in ``wh`` current from two streams; a restart goes on from the last finished batch."""
    def update(batch: DataFrame, number: int) -> None:
        update_totals(Warehouse(batch.sparkSession, wh.root), batch, number)

    writer = sales_rows(payments, orders).writeStream.foreachBatch(update).option(
        "checkpointLocation", f"{wh.root}/_checkpoints/province_sales")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def province_sales(wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """The current totals with the province's and its region's name on that day, each NULL if unknown."""
    totals = wh.read(TOTALS, TOTAL_COLUMNS) if wh.exists(wh.path(TOTALS)) else wh.spark.createDataFrame([], TOTAL_COLUMNS)
    names = lookup.select("dt", "kind", "id", "name", "parent_id").distinct()
    province = names.where("kind = 'base_province'").select("dt", F.col("id").alias("province_id"), F.col("name").alias("province_name"), "parent_id")
    region = names.where("kind = 'base_region'").select("dt", F.col("id").alias("parent_id"), F.col("name").alias("region_name"))
    return totals.join(province, ["dt", "province_id"], "left").join(region, ["dt", "parent_id"], "left").select(
        "dt", "province_id", "province_name", "region_name", "payment_count", "payment_amount")


def live_province_sales(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Stream all landed payments and orders of ``root`` into province totals, with ``restarts`` stops in between."""
    wh = new_warehouse(spark, "province-sales")
    for _ in range(restarts + 1):
        payments, orders = (spark.readStream.schema(SHOP_TABLES[name]).parquet(stream_path(root, name))
                            for name in ("payment_info", "order_info"))
        drain([start_sales(payments, orders, wh)])
    return province_sales(wh, read_input(spark, root, "base_lookup"))
