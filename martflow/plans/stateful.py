"""Entry points of the stateful jobs, as functions of ``(spark, root, day=None)``.

Each call gets a fresh warehouse under the shared folder (``workspace``) and
first builds whatever state the job needs as of the previous day, using the
range bootstraps in ``jobs``; then it runs the job itself for D and returns
its result. A production scheduler calls ``jobs`` directly against one
long-lived warehouse instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.dates import shift
from martflow.operators import logs
from martflow.plans import jobs
from martflow.plans.inputs import Inputs
from martflow.plans.workspace import new_warehouse
from martflow.schemas import SHOP_TABLES
from martflow.sources.delimited import read_delimited, write_delimited
from martflow.sources.warehouse import Warehouse

Day = str | _dt.date | None


def _prepared(spark: SparkSession, root: str, day: Day, purpose: str
              ) -> tuple[Warehouse, _dt.date, _dt.date]:
    """A warehouse holding all state as of D-1 (nothing on the first window day)."""
    src = Inputs(spark, root)
    d, first = src.day(day), src.first_day
    wh = new_warehouse(spark, purpose)
    if d > first:
        jobs.bootstrap_until(spark, root, wh, first, shift(d, -1))
    return wh, d, first


def shop_extract_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src = Inputs(spark, root)
    return jobs.shop_extract_day(spark, root, new_warehouse(spark, "extract"), src.day(day))


def log_detail_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src = Inputs(spark, root)
    return jobs.log_detail_day(spark, root, new_warehouse(spark, "log-detail"), src.day(day))


def shop_detail_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    wh, d, _ = _prepared(spark, root, day, "shop-detail")
    jobs.shop_extract_day(spark, root, wh, d)
    return jobs.shop_detail_day(spark, wh, d)


def summary_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    wh, d, _ = _prepared(spark, root, day, "summary")
    jobs.shop_extract_day(spark, root, wh, d)
    jobs.log_detail_day(spark, root, wh, d)
    jobs.shop_detail_day(spark, wh, d)
    return jobs.summary_day(spark, wh, d)


def topic_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    wh, d, first = _prepared(spark, root, day, "topic")
    jobs.shop_extract_day(spark, root, wh, d)
    jobs.log_detail_day(spark, root, wh, d)
    jobs.shop_detail_day(spark, wh, d)
    jobs.summary_day(spark, wh, d)
    return jobs.topic_day(spark, wh, d, first)


def report_day(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    wh, d, first = _prepared(spark, root, day, "report")
    jobs.shop_extract_day(spark, root, wh, d)
    jobs.log_detail_day(spark, root, wh, d)
    jobs.shop_detail_day(spark, wh, d)
    jobs.summary_day(spark, wh, d)
    jobs.topic_day(spark, wh, d, first)
    return jobs.report_day(spark, wh, d)


def topic_bootstrap(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src = Inputs(spark, root)
    d, first = src.day(day), src.first_day
    wh = new_warehouse(spark, "bootstrap")
    jobs.shop_extract_days(spark, root, wh, first, d)
    jobs.log_detail_days(spark, root, wh, first, d)
    jobs.store_user_history(wh, d)
    jobs.summary_days(wh, first, d)
    return jobs.topic_bootstrap(spark, wh, d)


def daily_run(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    wh, d, first = _prepared(spark, root, day, "daily")
    return jobs.daily_run(spark, root, wh, d, first)


def backfill_days(spark: SparkSession, root: str, first: Day = None, last: Day = None) -> DataFrame:
    """Backfill every day from ``first`` to ``last``, starting from state bootstrapped as of the eve of ``first``.

    ``first`` defaults to the first landed day and ``last`` to the latest one.
    """
    src = Inputs(spark, root)
    end, opening = src.day(last), src.first_day
    start = max(opening, src.day(first)) if first is not None else opening
    wh = new_warehouse(spark, "backfill")
    if start > opening:
        jobs.bootstrap_until(spark, root, wh, opening, shift(start, -1))
    return jobs.backfill_days(spark, root, wh, start, end, opening)


def _stored(spark: SparkSession, root: str, day: Day, tables: list[str], step: Callable
            ) -> tuple[Warehouse, _dt.date]:
    """A warehouse where ``step`` built its table as of D-1 from all history and then folded D."""
    src = Inputs(spark, root)
    d = src.day(day)
    wh = new_warehouse(spark, "stored-fact")
    for name in tables:
        wh.write_days(src.table(name).where(F.col("dt") <= F.lit(d)), f"raw/{name}")
    step(wh, shift(d, -1))
    step(wh, d)
    return wh, d


def user_history(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The stored history snapshot of D, folded from that of the day before."""
    wh, d = _stored(spark, root, day, ["user_info"], jobs.store_user_history)
    return wh.read_day("dwd/user_history", d).drop("dt")


def merge_coupon_use(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The stored coupon-claim fact after folding D, which rewrites only the partitions D touches."""
    wh, _ = _stored(spark, root, day, ["coupon_use"], jobs.merge_coupon_use_step)
    return wh.read("dwd/merge_coupon_use", column="part_date")


def merge_orders(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The stored order fact after folding D, which rewrites only the partitions D touches."""
    wh, _ = _stored(spark, root, day, ["order_info", "order_status_log"], jobs.merge_orders_step)
    return wh.read("dwd/merge_orders", column="part_date")


def load_raw_logs(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Land D's kept lines as partition D of the raw launch and raw event tables."""
    src = Inputs(spark, root)
    d = src.day(day)
    wh = new_warehouse(spark, "raw-logs")
    return land_raw_logs(wh, src.lines(d, d), d)


def land_raw_logs(wh: Warehouse, lines: DataFrame, day: _dt.date) -> DataFrame:
    """Write the launch and event topics of one arrival day; return what was written."""
    routed = logs.clean_and_route(lines.where(F.col("dt") == F.lit(day)))
    routed = wh.stage(routed, "routed_lines", day)
    for topic, table in ((logs.TOPIC_START, "ods/start_log"), (logs.TOPIC_EVENT, "ods/event_log")):
        wh.write_day(routed.where(F.col("topic") == topic).select("line"), table, day)
    launches = wh.read_day("ods/start_log", day).withColumn("topic", F.lit(logs.TOPIC_START))
    events = wh.read_day("ods/event_log", day).withColumn("topic", F.lit(logs.TOPIC_EVENT))
    return launches.unionByName(events).select("line", "topic", "dt")


def delimited_roundtrip(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Stage D's users and order lines as tab-separated text; read the users back typed."""
    src = Inputs(spark, root)
    d = src.day(day)
    wh = new_warehouse(spark, "delimited")
    staged = {}
    for name in ("user_info", "order_detail"):
        schema = SHOP_TABLES[name]
        rows = src.table(name).where(F.col("dt") == F.lit(d)).drop("dt")
        path = f"{wh.root}/staged/{name}/{d.isoformat()}"
        write_delimited(rows, path)
        staged[name] = (path, schema)
    path, schema = staged["user_info"]
    cols = T.StructType([f for f in schema.fields if f.name != "dt"])
    return read_delimited(spark, path, cols)
