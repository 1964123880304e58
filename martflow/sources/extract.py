"""Daily extracts from the shop database.

The source may be a JDBC table (``spark.read.jdbc`` with a partition column)
or any DataFrame; every filter below is a time range the source can push
down and use an index for, never a function wrapped around the column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import in_day

# Append-only tables and the time column that dates their rows.
NEW_ROW_TIMES = {
    "order_status_log": "operate_time",
    "payment_info": "payment_time",
    "order_refund_info": "create_time",
    "comment_info": "create_time",
}

# Mutable tables and the time columns whose change marks a row as changed.
CHANGE_TIMES = {
    "order_info": ["create_time", "operate_time"],
    "user_info": ["create_time", "operate_time"],
    "coupon_use": ["get_time", "using_time", "used_time"],
}


def extract_full(source: DataFrame, columns: list[str]) -> DataFrame:
    """A whole table, projected (dimension and snapshot tables)."""
    return source.select(*columns)


def extract_new(source: DataFrame, time_col: str, day: _dt.date) -> DataFrame:
    """Rows whose ``time_col`` falls on D."""
    return source.where(in_day(F.col(time_col), day))


def _latest_on_day(cols: list[str], day: _dt.date) -> Column:
    on_day = [F.when(in_day(F.col(c), day), F.col(c)) for c in cols]
    return F.greatest(*on_day) if len(on_day) > 1 else on_day[0]


def extract_changed(source: DataFrame, time_cols: list[str], day: _dt.date) -> DataFrame:
    """Rows where any of ``time_cols`` falls on D, with ``changed_time`` the latest of them.

    Deletes are not captured.
    """
    cond = None
    for c in time_cols:
        cond = in_day(F.col(c), day) if cond is None else cond | in_day(F.col(c), day)
    return source.where(cond).withColumn("changed_time", _latest_on_day(time_cols, day))


def extract_order_lines(lines: DataFrame, orders: DataFrame, day: _dt.date) -> DataFrame:
    """Lines created on D, each taking ``user_id`` from its order; lines of unknown orders drop."""
    ln = extract_new(lines, "create_time", day).distinct().drop("user_id")  # copies share ids
    owners = orders.groupBy(F.col("id").alias("order_id")).agg(F.max("user_id").alias("user_id"))
    return ln.join(owners, "order_id").select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time")


def state_as_of(source: DataFrame, day: _dt.date) -> DataFrame:
    """Per id, the row of the latest extract day <= D: the source table's state on D.

    Used when replaying history kept as daily change extracts.
    """
    rows = source.where(F.col("dt") <= F.lit(day))
    latest = rows.groupBy("id").agg(F.max("dt").alias("dt"))
    return rows.join(latest, ["id", "dt"], "left_semi").distinct()  # (id, dt) copies


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 1) -> DataFrame:
    """A database table read by ``num_partitions`` parallel range queries on a numeric column.

    Filters applied to the result (such as ``extract_new``'s time range) are
    sent to the database as WHERE clauses, where an index on the time column
    can serve them.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties)
