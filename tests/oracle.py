"""Run reference SQL in DuckDB over a folder of landed tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["app_log", "order_info", "order_status_log", "order_detail", "payment_info",
          "order_refund_info", "comment_info", "cart_info", "favor_info", "coupon_use",
          "user_info", "sku_info", "base_lookup", "coupon_info", "activity_info", "activity_order", "nation", "region"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Values compare exactly: decimals and integers by value, doubles bit for bit.

    Timestamps carry no zone and are compared without one; NaN equals NaN.
    """
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_recs = [dict(zip(names, r)) for r in res.fetchall()]
    missing_cols = [c for c in cols if c not in names]
    if missing_cols:
        return False, f"reference lacks columns {missing_cols}"
    want = rows_of(want_recs, cols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    lost = want - got
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"only in spark {list(extra.items())[:3]}; only in reference {list(lost.items())[:3]}")
