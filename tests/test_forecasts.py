"""Forecasts against simple rules on held-out days, and against made-up shops whose answer is known."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from martflow.operators import demand, recommend
from martflow.plans import forecasts
from martflow.plans.components import components, stored
from martflow.plans.inputs import Inputs

D = dt.date(2025, 6, 23)


def order_lines(spark, root) -> set:
    return {(r.id, r.user_id, r.sku_id, r.sku_num, r.dt) for r in Inputs(spark, root).table("order_detail").collect()}


@pytest.mark.parametrize("day", [dt.date(2025, 6, 21), D])
def test_demand_is_closer_than_repeating_the_last_week(spark, sf01, day):
    units: Counter = Counter()
    for _, _, sku, number, on in order_lines(spark, sf01):
        units[sku, on] += number
    rows = forecasts.sku_demand_forecast(spark, sf01, day).collect()
    assert sorted((r.sku_id, r.day) for r in rows) == sorted(
        (sku, day + dt.timedelta(ahead)) for sku in {s for s, on in units if on <= day} for ahead in range(1, 8))
    assert sum(abs(r.units - units[r.sku_id, r.day]) for r in rows) < sum(
        abs(units[r.sku_id, r.day - dt.timedelta(7)] - units[r.sku_id, r.day]) for r in rows)


def test_steady_demand_goes_on_and_later_rows_do_not_matter(spark):
    rows = [(i, 1, 2, D - dt.timedelta(i)) for i in range(12)] + [(0, 1, 2, D), (50, 2, 4, D), (60, 3, 9, D + dt.timedelta(1))]
    lines = spark.createDataFrame(rows, "id bigint, sku_id bigint, sku_num bigint, dt date")
    found = demand.demand_forecast(demand.daily_units(lines, D), D).collect()
    assert {r.sku_id for r in found} == {1, 2} and len(found) == 14
    assert all(r.units == pytest.approx(2.0) for r in found if r.sku_id == 1)
    assert all(0 < r.units < 4 for r in found if r.sku_id == 2)
    assert demand.demand_forecast(demand.daily_units(lines.where("id < 0"), D), D).count() == 0


@pytest.mark.parametrize("day", [dt.date(2025, 6, 16), D])
def test_recommendations_follow_their_rules_and_find_what_users_order(spark, data_dir, day):
    root = os.path.join(data_dir, "sf0.1")
    lines = order_lines(spark, root)
    before = {(user, sku) for _, user, sku, _, on in lines if on <= day}
    after = {(user, sku) for _, user, sku, _, on in lines if day < on <= day + dt.timedelta(7)}
    listed = {r.id for r in Inputs(spark, root).table("sku_info").where(f"dt = '{day}'").collect()}
    popular = [sku for sku, _ in Counter(sku for _, _, sku, _, on in lines if on <= day).most_common() if sku in listed]
    rows = forecasts.sku_recommendations(spark, root, day).collect()
    found = {(r.user_id, r.sku_id) for r in rows}
    users = {r.user_id for r in rows}
    assert len(found) == len(rows) and not found & before and {sku for _, sku in found} <= listed
    assert Counter(r.user_id for r in rows) == dict.fromkeys(users, 10) and {user for user, _ in before} <= users
    hits = sum((user, sku) in after for user in users for sku in [s for s in popular if (user, s) not in before][:10])
    assert len(found & after) >= 0.8 * hits


def test_users_of_separate_halves_get_their_own_half(spark, monkeypatch):
    """Made-up shop: even users take even SKUs, odd users odd ones, which are ordered three times as often."""
    rows = [(u * 100 + k, u, (u * 7 + k * k) % 30 * 2 + u % 2, D) for u in range(200) for k in range(9 if u % 2 else 3)]
    lines = spark.createDataFrame(rows, "id bigint, user_id bigint, sku_id bigint, dt date")
    pairs = stored(recommend.interests(lines, lines.limit(0), lines.where("id % 5 = 0"), D), "halves")
    groups = components(recommend.ties(pairs))
    catalogue = spark.range(60).withColumnRenamed("id", "sku_id")
    found = recommend.recommend(pairs, groups, catalogue, D).collect()
    assert len(found) == 2000 and sum(r.user_id % 2 == r.sku_id % 2 for r in found) >= 0.9 * len(found)
    few = recommend.recommend(pairs, groups, catalogue.where("sku_id < 4"), D).collect()
    bought = {(r[1], r[2]) for r in rows}
    assert {(r.user_id, r.sku_id) for r in few} == {(u, s) for u in range(200) for s in range(4)} - bought
    monkeypatch.setattr(recommend, "SKUS_PER_PASS", 25)
    assert {tuple(r) for r in recommend.recommend(pairs, groups, catalogue, D).collect()} == {tuple(r) for r in found}
