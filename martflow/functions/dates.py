"""Calendar helpers. Business dates are ``DateType``; times carry no zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(day: str | _dt.date) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def week_start(day: _dt.date) -> _dt.date:
    """The Monday on or before ``day``."""
    return day - _dt.timedelta(days=day.weekday())


def month_start(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def month_end(day: _dt.date) -> _dt.date:
    nxt = (day.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return nxt - _dt.timedelta(days=1)


def shift(day: _dt.date, days: int) -> _dt.date:
    return day + _dt.timedelta(days=days)


def day_label(first: _dt.date, last: _dt.date) -> str:
    """The ``yyyy-MM-dd_yyyy-MM-dd`` label of a day range."""
    return f"{first.isoformat()}_{last.isoformat()}"


def wall_time(moment: _dt.datetime) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``).

    Shop times carry no zone; a plain ``lit(datetime)`` would be read in the
    Python process's zone and compared after conversion to the session zone,
    which shifts day boundaries when the two differ.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def in_day(ts: Column, day: _dt.date) -> Column:
    """``ts`` lies in [day 00:00, day+1 00:00); a range the scan can push down."""
    start = _dt.datetime.combine(day, _dt.time())
    return (ts >= wall_time(start)) & (ts < wall_time(start + _dt.timedelta(days=1)))


def in_days(ts: Column, first: _dt.date, last: _dt.date) -> Column:
    """``ts`` lies in [first 00:00, last+1 00:00)."""
    start = _dt.datetime.combine(first, _dt.time())
    end = _dt.datetime.combine(last, _dt.time()) + _dt.timedelta(days=1)
    return (ts >= wall_time(start)) & (ts < wall_time(end))
