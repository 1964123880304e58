"""Live sales by province: any order of arrival and any stop give the totals of the payment fact."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.plans.reference_sql import REFERENCE_SQL
from martflow.schemas import SHOP_TABLES
from martflow.sources.warehouse import Warehouse
from martflow.streaming import sales
from martflow.streaming.ingest import drain
from oracle import compare, duck


def test_streamed_totals_match_reference(spark, sf001):
    ok, msg = compare(sales.live_province_sales(spark, sf001), duck(sf001), REFERENCE_SQL["live_province_sales"])
    assert ok, msg


@pytest.mark.parametrize("first", ["payment_info", "order_info"])
def test_either_stream_may_come_first_and_stop(spark, odd, monkeypatch, first):
    root, wh = tempfile.mkdtemp(prefix="live-"), Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    second = "order_info" if first == "payment_info" else "payment_info"
    for name in (first, second):
        os.mkdir(f"{root}/{name}")

    def run():
        payments, orders = (spark.readStream.schema(SHOP_TABLES[name]).parquet(f"{root}/{name}") for name in ("payment_info", "order_info"))
        drain([sales.start_sales(payments, orders, wh)])

    for name in (first, second):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        for half in (0, 1):
            rows.where(F.pmod("id", F.lit(2)) == half).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
            if (name, half) == (second, 1):  # stopped after the rows have landed, before their totals are stored
                with monkeypatch.context() as patch:
                    patch.setattr(Warehouse, "write_days", lambda *args, **options: 1 / 0)
                    with pytest.raises(Exception, match="division by zero"):
                        run()
            run()
    ok, msg = compare(sales.province_sales(wh, spark.read.parquet(f"{odd}/base_lookup.parquet")), duck(odd), REFERENCE_SQL["live_province_sales"])
    assert ok, msg
