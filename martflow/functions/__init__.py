"""Column expressions shared by the operators: text cleanup, JSON fields, dates, ratios."""

from martflow.functions.dates import (
    day_label,
    in_day,
    month_start,
    to_day,
    week_start,
)
from martflow.functions.json import json_fields
from martflow.functions.measures import count_where, percent, ratio
from martflow.functions.text import strip_control, strip_trailing_pipes

__all__ = [
    "count_where",
    "day_label",
    "in_day",
    "json_fields",
    "month_start",
    "percent",
    "ratio",
    "strip_control",
    "strip_trailing_pipes",
    "to_day",
    "week_start",
]
