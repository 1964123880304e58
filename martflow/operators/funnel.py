"""Product funnel in time order: shown, clicked, viewed, favoured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import json_fields

STAGES = ["shown", "clicked", "viewed", "favoured"]


def product_steps(events: DataFrame) -> DataFrame:
    """``mid_id, product_id, stage, t`` of the events of ``timed_events`` that belong to a stage of the funnel.

    Events without a device, a product or a client time of 13 digits are skipped.
    """
    kv = json_fields(F.col("event_json"), ["goodsid", "course_id", "action"])
    name, action = F.col("event_name"), F.col("kv.action")
    stage = (F.when((name == "display") & (action == "1"), "shown").when((name == "display") & (action == "2"), "clicked")
             .when(name == "newsdetail", "viewed").when(name == "favorites", "favoured"))
    product = F.when(name == "favorites", F.col("kv.course_id")).otherwise(F.col("kv.goodsid"))
    timed = events.where(name.isin("display", "newsdetail", "favorites") & (F.col("mid_id") != "")
                         & F.col("event_time").rlike("^[0-9]{13}$"))
    return timed.select("mid_id", "event_name", kv.alias("kv"), F.col("event_time").cast("bigint").alias("t")).select(
        "mid_id", product.alias("product_id"), stage.alias("stage"), "t").where("product_id <> '' AND stage IS NOT NULL")


def ordered_funnel(steps: DataFrame) -> DataFrame:
    """Per product, the devices that reached each stage by events that follow one another.

    A device that reaches a stage at all reaches it from its earliest possible event of the stage before, so one time
    per device and product is enough to carry on. Each stage is a join and a minimum, both of which split busy devices.
    """
    key = ["mid_id", "product_id"]
    reached, counts = None, None
    for stage in STAGES:
        events = steps.where(F.col("stage") == stage).select(*key, "t")
        if reached is not None:
            events = events.join(reached.withColumnRenamed("t", "since"), key).where("t > since")
        reached = events.groupBy(*key).agg(F.min("t").alias("t"))
        devices = reached.select("product_id", *[F.lit(int(s == stage)).cast("bigint").alias(s) for s in STAGES])
        counts = devices if counts is None else counts.unionByName(devices)
    return counts.groupBy("product_id").agg(*[F.sum(s).alias(s) for s in STAGES])
