"""Aggregate and ratio helpers with the warehouse's NULL rules.

Counts and amounts are 0 on empty input; ratios are NULL when the divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 (not NULL) over no rows."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
