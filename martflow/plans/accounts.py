"""User accounts that belong together because they share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import strip_control
from martflow.operators import logs
from martflow.plans.components import components, stored
from martflow.sources.tables import read_input


def device_users(lines: DataFrame) -> DataFrame:
    """Distinct ``mid_id, user_id`` of all launches and envelopes with a numeric user id."""
    seen = logs.parse_launches(lines).select("mid_id", "user_id").unionByName(logs.parse_envelopes(lines).select("mid_id", "user_id"))
    user = strip_control(F.col("user_id"))
    return seen.select("mid_id", F.when(user.rlike("^[0-9]+$"), user.try_cast("bigint")).alias("user_id")).where(
        "user_id IS NOT NULL").distinct()


def account_groups(seen: DataFrame) -> DataFrame:
    """Per account of ``device_users``, its group's smallest account and how many accounts and devices the group has.

    A device links all its users through the smallest one, so a device with many users costs no pairs. Missing ids and
    placeholders of zeros and dashes link nobody.
    """
    seen = stored(seen, "device-users")
    devices = seen.where(F.col("mid_id").rlike("[^0-]")).groupBy("mid_id").agg(F.min("user_id").alias("first"))
    links = seen.join(devices, "mid_id").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    reached = components(links).withColumnRenamed("node", "user_id")
    users = stored(seen.select("user_id").distinct().join(reached, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")), "accounts")
    groups = users.groupBy("component").agg(F.min("user_id").alias("group_id"), F.count(F.lit(1)).alias("group_users"))
    linking = devices.join(users, F.col("first") == F.col("user_id")).groupBy("component").agg(F.count(F.lit(1)).alias("group_devices"))
    return users.join(groups, "component").join(linking, "component", "left").select(
        "user_id", "group_id", "group_users", F.coalesce("group_devices", F.lit(0)).alias("group_devices"))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account groups over the whole landed log of ``root``."""
    return account_groups(device_users(read_input(spark, root, "app_log")))
