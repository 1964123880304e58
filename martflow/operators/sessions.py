"""Visits of devices, separated by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Milliseconds of silence after which a new visit starts.
SILENCE = 30 * 60 * 1000


def app_sessions(records: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Visits from ``records`` (see ``logs.log_records``), each record counted once however often it landed.

    Records whose ``app_time`` is not 13 digits, or without a device, are skipped. Records in the
    same slot of ``silence`` milliseconds always belong to one visit, so each device is reduced to its
    slots first: even the busiest device brings at most 48 rows a day into the ordered window.
    """
    usable = records.where((F.col("mid_id") != "") & (F.length("app_time") == 13) & F.col("app_time").rlike("^[0-9]{13}"))
    once = usable.distinct().withColumn("at", F.col("app_time").cast("bigint"))
    sums = {"launch_count": "launches", "envelope_count": "envelopes", "event_count": "events"}
    slots = once.groupBy("mid_id", (F.col("at") - F.col("at") % silence).alias("slot")).agg(
        F.min("at").alias("start_ms"), F.max("at").alias("end_ms"), *[F.sum(c).alias(n) for n, c in sums.items()])
    in_order = Window.partitionBy("mid_id").orderBy("slot")
    pause = F.col("start_ms") - F.lag("end_ms").over(in_order)
    opened = slots.withColumn("opens", F.when(pause <= silence, 0).otherwise(1))
    numbered = opened.withColumn("visit", F.sum("opens").over(in_order))
    return numbered.groupBy("mid_id", "visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        *[F.sum(n).cast("bigint").alias(n) for n in sums]).drop("visit")
