"""What customers will order: SKUs for each user, and units of each SKU. By default both look ahead from a week before the last day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import shift, to_day
from martflow.operators import demand, recommend
from martflow.plans.components import components, stored
from martflow.plans.inputs import Inputs

Day = str | _dt.date | None


def _cutoff(src: Inputs, day: Day) -> _dt.date:
    return to_day(day) if day is not None else shift(src.day(None), -demand.HORIZON)


def sku_demand_forecast(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Expected units of every SKU on each of the seven days after D."""
    src = Inputs(spark, root)
    d = _cutoff(src, day)
    return demand.demand_forecast(stored(demand.daily_units(src.table("order_detail"), d), "daily-units"), d)


def sku_recommendations(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Ten SKUs of D's catalogue for every user seen up to D, none of which they ordered before."""
    src = Inputs(spark, root)
    d = _cutoff(src, day)
    pairs = stored(recommend.interests(src.table("order_detail"), src.table("cart_info"), src.table("favor_info"), d), "interests")
    catalogue = src.table("sku_info").where(F.col("dt") == F.lit(d)).select(F.col("id").alias("sku_id"))
    return recommend.recommend(pairs, components(recommend.ties(pairs)), catalogue, d)
