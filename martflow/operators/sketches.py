"""Approximate distinct devices from launch rows, through mergeable HLL sketches.

Each day's launches are folded into one HyperLogLog sketch (DataSketches HLL,
``hll_sketch_agg``), a fixed-size binary value of at most 2^LG_K bytes built
with partial aggregation, so no device's rows ever meet in one task. Week- and
month-to-date figures union the daily sketches (``hll_union_agg``) instead of
rescanning launches; the daily sketch table can be kept like any summary.

At LG_K = 16 the relative standard error is about 0.4%, and small sets are
counted exactly (the sketch stays in list mode).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import month_start, week_start

LG_K = 16


def daily_device_sketches(launches: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per day: an HLL sketch of device ids, launch rows, and whether a NULL device launched."""
    return launches.groupBy("dt").agg(
        F.hll_sketch_agg("mid_id", lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("launch_rows"),
        F.max(F.col("mid_id").isNull().cast("int")).alias("null_device"))


def _estimate(cond: Column) -> Column:
    union = F.hll_union_agg(F.when(cond, F.col("sketch")))
    est = F.coalesce(F.hll_sketch_estimate(union), F.lit(0)) + \
        F.coalesce(F.max(F.when(cond, F.col("null_device"))), F.lit(0))
    rows = F.coalesce(F.sum(F.when(cond, F.col("launch_rows"))), F.lit(0))
    return F.least(est, rows).cast("double")


def approx_active_devices(sketches: DataFrame, day: _dt.date) -> DataFrame:
    """Estimated distinct devices launching on D, in [W, D] and in [M, D].

    A NULL device id counts as one device; an estimate never exceeds the
    launch rows it covers, and is 0 when there are none.
    """
    return sketches.agg(
        _estimate(F.col("dt") == F.lit(day)).alias("day_est"),
        _estimate(F.col("dt").between(F.lit(week_start(day)), F.lit(day))).alias("wk_est"),
        _estimate(F.col("dt").between(F.lit(month_start(day)), F.lit(day))).alias("mn_est"),
    ).select(F.lit(day).alias("dt"), "day_est", "wk_est", "mn_est")
