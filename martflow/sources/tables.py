"""Input tables: the landed app log and the shop extracts, one Parquet dataset each.

An input folder holds ``<root>/<name>.parquet`` (a file or a partitioned
directory); either way filters on ``dt`` reach the scan as pushed filters or
partition pruning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.schemas import APP_LOG, SHOP_TABLES


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(root, name))


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names, order or types (nullability is ignored)."""
    have = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have == want:
        return []
    problems = []
    have_d, want_d = dict(have), dict(want)
    for name, t in want:
        if name not in have_d:
            problems.append(f"missing column {name} {t}")
        elif have_d[name] != t:
            problems.append(f"column {name} is {have_d[name]}, declared {t}")
    for name, _ in have:
        if name not in want_d:
            problems.append(f"undeclared column {name}")
    if not problems:
        problems.append("column order differs from the declared order")
    return problems


def declared(name: str) -> T.StructType:
    return APP_LOG if name == "app_log" else SHOP_TABLES[name]


def day_bounds(df: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First and last ``dt`` of a table (one tiny aggregate over the pruned column)."""
    row = df.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    return row["lo"], row["hi"]
