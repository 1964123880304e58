"""Report semantics on small hand-built topic and summary rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martflow.operators import history, reports

D = dt.date(2024, 1, 21)  # a Sunday


def day(n: int) -> dt.date:
    return D + dt.timedelta(days=n)


def topic(spark, rows):
    return spark.createDataFrame(
        rows, "mid_id string, login_date_first date, login_date_last date")


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "mid_id string, dt date")


def test_empty_inputs_give_zero_counts_and_null_ratios(spark):
    empty = topic(spark, [])
    assert reports.active_devices(empty, D).first().day_count == 0
    assert reports.churned_devices(empty, D).first().wastage_count == 0
    ret = reports.device_retention(empty, D).collect()
    assert [r.retention_day for r in ret] == [1, 2, 3]
    assert all(r.new_mid_count == 0 and r.retention_ratio is None for r in ret)
    users = spark.createDataFrame([], "user_id bigint, login_date_first date, login_date_last date, "
                                      "payment_date_first date, payment_count bigint")
    m = reports.member_summary(users, D).first()
    assert m.users == 0 and m.day_users2users is None


def test_weekend_and_month_end_flags(spark):
    empty = topic(spark, [])
    sat = reports.active_devices(empty, day(-1)).first()
    sun = reports.active_devices(empty, D).first()
    leap = reports.active_devices(empty, dt.date(2024, 2, 29)).first()
    assert (sat.is_weekend, sun.is_weekend, leap.is_monthend) == ("N", "Y", "Y")


def test_silent_and_churn_boundaries(spark):
    t = topic(spark, [("a", day(-7), day(-7)), ("b", day(-6), day(-6)), (None, day(-9), day(-8))])
    assert reports.silent_devices(t, D).first().silent_count == 1
    assert reports.churned_devices(t, D).first().wastage_count == 2


def test_consecutive_days_counts_each_device_once(spark):
    rows = [("a", day(k)) for k in (-6, -5, -4, -2, -1, 0)] + \
           [("b", day(k)) for k in (-6, -5, -3, -2)] + [(None, day(k)) for k in (-2, -1, 0)]
    out = reports.consecutive_days(daily_rows(spark, rows), D).first()
    assert out.continuity_count == 2
    assert out.wk_dt == "2024-01-15_2024-01-21"


def test_consecutive_weeks_needs_all_three(spark):
    w = dt.date(2024, 1, 15)
    rows = [("a", w - dt.timedelta(days=14)), ("a", w - dt.timedelta(days=3)), ("a", w),
            ("b", w - dt.timedelta(days=14)), ("b", w)]
    out = reports.consecutive_weeks(daily_rows(spark, rows), D).first()
    assert out.continuity_count == 1 and out.wk_dt == "2024-01-01_2024-01-21"


def test_returning_devices_label_and_null_key(spark):
    w = dt.date(2024, 1, 15)
    t = topic(spark, [("a", day(-30), D), (None, day(-30), D), ("c", day(-30), D)])
    last_week = daily_rows(spark, [("c", w - dt.timedelta(days=2))])
    out = reports.returning_devices(t, last_week, D).first()
    assert out.back_count == 2 and out.wk_dt == "2024-01-15_2024-01-21"


def _sku(spark, rows):
    return spark.createDataFrame(
        [(i, f, c, Decimal(pa), g, m, b, z, D) for i, f, c, pa, g, m, b, z in rows],
        "sku_id bigint, favor_count bigint, cart_num bigint, payment_amount decimal(38,2), "
        "appraise_good_count bigint, appraise_mid_count bigint, appraise_bad_count bigint, "
        "appraise_default_count bigint, dt date")


def test_top_lists_descend_and_break_ties_by_sku(spark):
    rows = [(i, 5, i, 1, 0, 0, 0, 0) for i in range(1, 12)]
    top = reports.top_favorited(_sku(spark, rows), D).collect()
    assert [r.sku_id for r in top] == list(range(1, 11))
    carts = reports.top_carted(_sku(spark, rows), D).collect()
    assert [r.cart_num for r in carts] == list(range(11, 1, -1))


def test_bad_review_ratio_nulls_last(spark):
    rows = [(1, 0, 0, 0, 0, 0, 0, 0), (2, 0, 0, 0, 1, 0, 1, 0), (3, 0, 0, 0, 0, 0, 2, 0)]
    top = reports.top_bad_reviews(_sku(spark, rows), D).collect()
    assert [(r.sku_id, r.appraise_bad_ratio) for r in top] == [(3, 100.0), (2, 50.0), (1, None)]


def test_product_counts_counts_null_spu_once(spark):
    t = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, None)], "sku_id bigint, spu_id bigint")
    out = reports.product_counts(t, D).first()
    assert (out.sku_num, out.spu_num) == (4, 2)


def test_funnel_ratio_can_exceed_100(spark):
    active = spark.createDataFrame([(D, 10)], "dt date, day_count bigint")
    users = spark.createDataFrame([(1, 1, 0, 0, D), (2, 0, 1, 0, D), (3, 0, 1, 1, D)],
                                  "user_id bigint, cart_count bigint, order_count bigint, "
                                  "payment_count bigint, dt date")
    f = reports.conversion_funnel(active, users, D).first()
    assert f.cart2order_convert_ratio == 200.0 and f.visitor2cart_convert_ratio == 10.0


def test_literal_top_lists_ascend(spark):
    rows = [(i, i, 13 - i, 1, 0, 0, 0, 0) for i in range(1, 13)]
    fav = reports.top_favorited(_sku(spark, rows), D, literal=True).collect()
    assert [r.favor_count for r in fav] == list(range(1, 11))
    fav = reports.top_favorited(_sku(spark, rows), D).collect()
    assert [r.favor_count for r in fav] == list(range(12, 2, -1))


def test_literal_topic_measures(spark):
    from martflow.operators import topics
    users = spark.createDataFrame(
        [(1, 1, 0, D - dt.timedelta(days=k), k == 0) for k in range(3)],
        "user_id bigint, login_count bigint, order_count bigint, dt date, o boolean")
    users = users.withColumn("order_count", users.o.cast("bigint")).drop("o")
    for c in ("order_amount", "payment_amount"):
        users = users.withColumn(c, users.order_count.cast("decimal(38,2)"))
    users = users.withColumn("payment_count", users.order_count)
    assert topics.user_topic(users, D).first().login_last_30d_count == 3
    assert topics.user_topic(users, D, literal=True).first().login_last_30d_count == 1
    sku = spark.createDataFrame([(7, D)], "sku_id bigint, dt date")
    for m, t in topics.SKU_MEASURES.items():
        sku = sku.withColumn(m, (sku.sku_id * 0 + (30 if m == "payment_amount" else
                                                   3 if m == "payment_num" else 1)).cast(t))
    catalogue = spark.createDataFrame([(7, 1, D)], "id bigint, spu_id bigint, dt date")
    fixed = topics.sku_topic(sku, catalogue, D).first()
    orig = topics.sku_topic(sku, catalogue, D, literal=True).first()
    assert (fixed.payment_count, fixed.payment_num, float(fixed.payment_amount)) == (1, 3, 30.0)
    assert (orig.payment_count, orig.payment_num, float(orig.payment_amount)) == (1, 1, 1.0)


def test_member_history_counts_each_day(spark):
    first, last = D, D + dt.timedelta(days=3)
    rows = [(1, -2, 1, 0), (1, 0, 2, 1), (1, 0, 2, 1), (2, 1, 0, 0), (2, 3, 1, 1), (None, 1, 1, None), (None, 2, None, 1), (3, 9, 1, 1)]
    days = spark.createDataFrame([(u, D + dt.timedelta(days=n), logins, paid) for u, n, logins, paid in rows],
                                 "user_id long, dt date, login_count long, payment_count long")
    columns = ("day_users", "day_new_users", "day_new_payment_users", "payment_users", "users")
    found = history.member_summary_history(days, first, last).orderBy("dt")
    assert [tuple(r[c] for c in columns) for r in found.collect()] == [
        (2, 0, 1, 1, 1), (1, 1, 0, 1, 3), (0, 0, 1, 2, 3), (1, 1, 1, 3, 3)]
    empty = history.member_summary_history(days.where("false"), first, last)
    assert [tuple(r[c] for c in columns) for r in empty.collect()] == [(0,) * 5] * 4
