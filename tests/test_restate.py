"""Late payments carried through stored summaries, topics and reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.plans import jobs, queries as q
from martflow.plans.inputs import Inputs
from martflow.plans.restate import restate_payments
from martflow.sources.warehouse import Warehouse
from oracle import rows_of

TABLES = [f"dws/{t}" for t in jobs.SUMMARY_TABLES] + [f"dwt/{t}" for t in jobs.TOPICS] + [f"ads/{t}" for t in jobs.REPORTS]

LATER_REPORTS = ["ads/member_summary", "ads/product_counts", "ads/top_refund_rate"]
CORRECTED = ["dws/user_daily", "dws/sku_daily", "dwt/user_topic", "dwt/sku_topic", "ads/payment_summary", "ads/conversion_funnel",
             "ads/order_summary", "ads/top_sales", "ads/top_favorited", "ads/top_carted", "ads/top_bad_reviews", *LATER_REPORTS]


def contents(wh, first, last):
    frames = {t: wh.read_days(t, first, last) for t in TABLES}
    return {t: rows_of([r.asDict() for r in df.collect()], sorted(df.columns)) for t, df in frames.items()}


@pytest.fixture(scope="module")
def restated(spark, sf001):
    """A week stored without the payments of its first day, and then corrected."""
    opening, last = Inputs(spark, sf001).bounds
    day = shift(last, -3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jobs.bootstrap_until(spark, sf001, wh, opening, shift(day, -1))
    jobs.shop_extract_range(spark, sf001, wh, day, last)
    payments = Inputs(spark, sf001).table("payment_info").where(F.col("dt") == F.lit(day))
    wh.write_day(payments.where(F.lit(False)), "raw/payment_info", day)
    jobs.log_detail_days(spark, sf001, wh, day, last)
    jobs.shop_detail_range(wh, day, last)
    jobs.summary_range(wh, day, last)
    jobs.topic_range(wh, day, last, opening)
    jobs.report_range(wh, day, last)
    before = contents(wh, day, last)
    wh.write_day(payments, "raw/payment_info", day)
    return wh, day, last, before, restate_payments(wh, day, last).collect()


def test_corrected_tables_equal_the_queries_over_complete_input(spark, sf001, restated):
    wh, day, last, _, _ = restated
    for table in CORRECTED:
        for d in {day, last if table.startswith("dwt") or table in LATER_REPORTS else day}:
            found = wh.read_day(table, d)
            expected = getattr(q, table.split("/")[1])(spark, sf001, d)
            names = [c for c in found.columns if c != "dt"]
            assert rows_of([r.asDict() for r in found.collect()], names) == \
                rows_of([r.asDict() for r in expected.collect()], names), (table, d)


def test_changed_partitions_are_reported_and_a_second_run_changes_nothing(restated):
    wh, day, last, before, changes = restated
    after = contents(wh, day, last)
    assert {r.table_name for r in changes} == {t.split("/")[1] for t in TABLES if before[t] != after[t]}
    assert {r.dt for r in changes if r.table_name == "user_topic"} == {shift(day, i) for i in range(4)}
    assert {r.dt for r in changes if r.table_name == "user_daily"} == {day}
    assert restate_payments(wh, day, last).count() == 0
    assert contents(wh, day, last) == after
