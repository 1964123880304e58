"""Physical plan checks: the queries stay in the JVM, push their day filters to the scan,
read only the columns they need, and never plan an all-pairs join."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from martflow.operators import history, logs
from martflow.plans import jobs, ranges
from martflow.plans import queries as q
from martflow.plans.inputs import Inputs

DAY_QUERIES = ["clean_log_lines", "parse_launches", "explode_events", "display_events",
               "device_daily", "user_daily", "sku_daily", "coupon_daily", "sale_detail_daily",
               "order_milestones", "fact_order_detail", "fact_payment", "top_sales",
               "order_summary", "consecutive_days"]
HISTORY_QUERIES = ["device_topic", "user_topic", "sku_topic", "coupon_topic", "active_devices",
                   "device_retention", "returning_devices", "member_summary", "payment_summary",
                   "merge_orders", "merge_coupon_use", "user_history", "extract_changed_rows",
                   "approx_active_devices"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", DAY_QUERIES + HISTORY_QUERIES)
def test_no_python_and_no_all_pairs_joins(spark, sf001, name):
    text = plan(getattr(q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("name", DAY_QUERIES)
def test_day_filter_reaches_the_scan(spark, sf001, name):
    text = plan(getattr(q, name)(spark, sf001))
    scans = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    assert scans and all("dt" in s for s in scans), scans


def test_log_queries_read_only_line_and_day(spark, sf001):
    text = plan(q.device_topic(spark, sf001))
    reads = [line for line in text.splitlines() if "ReadSchema" in line]
    assert reads and all("struct<line:string,dt:date>" in r for r in reads)


def test_fact_reads_are_pruned(spark, sf001):
    text = plan(q.fact_refund(spark, sf001))
    assert "comment_txt" not in text
    text = plan(q.fact_review(spark, sf001))
    reads = [line for line in text.splitlines() if "ReadSchema" in line]
    assert reads and all("comment_txt" not in r for r in reads)


def test_range_reports_build_no_device_day_grid(spark, sf001):
    text = plan(ranges.device_reports_range(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_lines_of_one_day_are_parsed_by_many_tasks(spark, tmp_path):
    day = dt.date(2025, 6, 1)
    lines = spark.range(1000).select(F.col("id").cast("string").alias("line"), F.lit(day).alias("dt"))
    lines.coalesce(1).write.parquet(f"{tmp_path}/app_log.parquet")
    filled = jobs.day_lines(spark, str(tmp_path), day).select(F.spark_partition_id()).distinct().count()
    assert filled == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_envelopes_are_parsed_once_and_device_fields_read_together(spark):
    lines = spark.createDataFrame([("x", dt.date(2025, 6, 1))], "line string, dt date")
    plan = logs.explode_events(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.cm") == 1
    assert plan.count("from_json(") == 2  # the texts of the events, then each event


def test_log_lines_with_nothing_to_trim_are_not_trimmed(spark, sf001):
    """Trimming goes over a whole line, so the ends of the line itself are looked at first."""
    text = plan(q.silent_devices(spark, sf001))
    assert re.search(r"StartsWith\(line#\d+, \{\) AND EndsWith\(line#\d+, \}\)\) OR", text)


def test_member_history_reads_the_log_once(spark, sf001):
    src = Inputs(spark, sf001)
    day = src.day(None)
    text = plan(history.member_summary_history(src.user_daily(None, day), src.first_day, day))
    assert sum("app_log.parquet" in line for line in text.splitlines() if line.startswith("Location")) == 1
