"""Typed event tables: one per event name, payload keys read from ``event_json``.

A single function and the payload registry in ``martflow.schemas`` cover all
ten types; each is a filter plus one ``from_json`` projection, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import json_fields
from martflow.schemas import COMMON_COLUMNS, EVENT_PAYLOADS

# Query names of the typed tables, keyed by event name.
EVENT_TABLES = {
    "display": "display_events",
    "newsdetail": "newsdetail_events",
    "loading": "loading_events",
    "ad": "ad_events",
    "notification": "notification_events",
    "active_background": "background_events",
    "comment": "comment_events",
    "favorites": "favorites_events",
    "praise": "praise_events",
    "error": "error_events",
}


def event_table(base_events: DataFrame, event_name: str) -> DataFrame:
    """Rows of ``base_events`` named exactly ``event_name``, with typed payload columns.

    Notifications carry their type under ``type`` when ``noti_type`` is absent.
    """
    fields = EVENT_PAYLOADS[event_name]
    keys = list(fields)
    if event_name == "notification":
        keys.append("type")
    rows = base_events.where(F.col("event_name") == event_name).select(
        *COMMON_COLUMNS, json_fields(F.col("event_json"), keys).alias("kv"), "server_time", "dt")
    payload = []
    for key in fields:
        col = F.col("kv")[key]
        if event_name == "notification" and key == "noti_type":
            col = F.coalesce(col, F.col("kv")["type"])
        payload.append(col.alias(key))
    return rows.select(*COMMON_COLUMNS, *payload, "server_time", "dt")
