"""Units that will be ordered of each SKU on the days to come, by exponential smoothing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import shift

HORIZON = 7
#: Share by which a day counts less than the next one.
DECAY = 0.2


def daily_units(lines: DataFrame, day: _dt.date) -> DataFrame:
    """``sku_id, dt, units`` of all days up to D that have order lines; a line landed twice counts once."""
    return lines.where(F.col("dt") <= F.lit(day)).select("id", "sku_id", "sku_num", "dt").distinct().groupBy("sku_id", "dt").agg(
        F.sum("sku_num").cast("double").alias("units"))


def demand_forecast(units: DataFrame, day: _dt.date, horizon: int = HORIZON) -> DataFrame:
    """``sku_id, day, units, dt``: the same expected units for each of the ``horizon`` days after D.

    ``units`` come from ``daily_units``. A SKU's forecast is its mean over all days since the first one with orders, later
    days counting more and days without orders as 0. A weekly season is left out: on few orders per SKU it adds more noise
    than it explains. No rows give no rows.
    """
    keep = 1 - DECAY
    weight = F.pow(F.lit(keep), F.datediff(F.lit(day), "dt"))
    oldest = units.agg(F.datediff(F.lit(day), F.min("dt"))).first()[0] or 0
    mean = F.sum(weight * F.col("units")) * DECAY / (1 - keep ** (oldest + 1))
    ahead = F.explode(F.sequence(F.lit(shift(day, 1)), F.lit(shift(day, horizon))))
    return units.groupBy("sku_id").agg(mean.alias("units")).select("sku_id", ahead.alias("day"), "units", F.lit(day).alias("dt"))
