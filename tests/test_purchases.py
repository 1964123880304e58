"""Payment delays and repeat purchases against plain computations."""

from __future__ import annotations

import datetime as dt

import pytest

from martflow.operators import purchases
from martflow.plans import analyses
from martflow.plans.inputs import Inputs

D = dt.date(2025, 6, 30)


def test_delay_percentiles_stay_within_the_rank_error(spark, sf01):
    first, last = Inputs(spark, sf01).bounds
    made = {(r.dt, r.id): r.create_time for r in Inputs(spark, sf01).table("order_info").collect()}
    delays: dict = {}
    for r in Inputs(spark, sf01).table("payment_info").collect():
        if (r.dt, r.order_id) in made:
            minutes = (r.payment_time - made[r.dt, r.order_id]).total_seconds() / 60
            for span in {(r.dt, r.dt), (first, last)}:
                delays.setdefault(span, []).append(minutes)
    rows = analyses.payment_delay_percentiles(spark, sf01).collect()
    assert {(r.first_day, r.last_day): r.payments for r in rows} == {span: len(v) for span, v in delays.items()}
    for r in rows:
        values = delays[r.first_day, r.last_day]
        for p, found in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            assert sum(v < found for v in values) <= (p + 0.005) * len(values)
            assert sum(v <= found for v in values) >= (p - 0.005) * len(values)


def test_merged_sketches_of_many_payments_stay_within_the_rank_error(spark):
    """Delays of 0 to 299,999 minutes over three days, whose percentiles are known."""
    rows = spark.range(300_000).selectExpr("id AS order_id", "date_add(DATE'2025-06-28', CAST(id % 3 AS INT)) AS dt",
                                           "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS create_time", "id * INTERVAL 1 MINUTE AS wait")
    orders = rows.selectExpr("order_id AS id", "dt", "create_time")
    payments = rows.selectExpr("order_id", "dt", "create_time + wait AS payment_time")
    sketches = purchases.daily_delay_sketches(payments, orders)
    found = purchases.payment_delay_percentiles(sketches, dt.date(2025, 6, 28), D).where("first_day <> last_day").first()
    assert found.payments == 300_000
    for p, value in ((0.5, found.p50_minutes), (0.9, found.p90_minutes), (0.99, found.p99_minutes)):
        assert value / 300_000 == pytest.approx(p, abs=0.005)


def test_repeat_purchase_curve_of_a_worked_example(spark):
    """User 1 returns after 2 days, user 2 on the same day, user 3 not in 3 days, user 4 not since today."""
    orders = spark.createDataFrame(
        [(i, user, dt.datetime(2025, 6, day), dt.date(2025, 6, landed)) for i, user, day, landed in
         [(1, 1, 20, 20), (1, 1, 20, 21), (2, 1, 22, 22), (3, 1, 25, 25), (4, 2, 5, 5), (5, 2, 5, 5), (6, 3, 27, 27), (7, 4, 30, 30)]],
        "id bigint, user_id bigint, create_time timestamp_ntz, dt date")
    rows = purchases.repeat_purchase_curve(orders, D).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.returned) for r in rows] == [(0, 4, 1), (1, 2, 0), (2, 2, 1), (3, 1, 0)]
    assert [r.not_returned_share for r in rows] == pytest.approx([0.75, 0.75, 0.375, 0.375])
    assert purchases.repeat_purchase_curve(orders.where("id < 0"), D).count() == 0
