"""Entry points for the multi-day device queries: report ranges and churn scoring."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.dates import to_day
from martflow.operators import churn, history
from martflow.plans.inputs import Inputs
from martflow.plans.workspace import new_warehouse

Day = str | _dt.date | None


def device_reports_range(spark: SparkSession, root: str, first: Day = None, last: Day = None
                         ) -> DataFrame:
    """Every device report for each day of [first, last] (default: the whole landed window)."""
    src = Inputs(spark, root)
    lo = to_day(first) if first is not None else src.first_day
    hi = src.day(last)
    # Stored device_daily partitions can replace this derivation in a warehouse.
    return history.device_reports_range(src.device_daily(None, hi), lo, hi)


def device_churn_prediction(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    src = Inputs(spark, root)
    d = src.day(day)
    # Only the launch counts are kept: the joined attribute texts of busy devices are never built.
    days = new_warehouse(spark, "churn").stage(src.device_daily(None, d).select("mid_id", "login_count", "dt"), "device_days", d)
    return churn.device_churn_prediction(days, d)
