"""Hand-built cases for edge semantics of the detail, summary and topic layers.

Every row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators import daily, model, reports, topics
from martflow.plans import jobs
from martflow.schemas import DEVICE_ATTRIBUTES, SHOP_TABLES
from martflow.sources.warehouse import Warehouse

D = dt.date(2025, 6, 20)


def ts(day: dt.date, h: int = 12, m: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(h, m))


def days(n: int) -> dt.date:
    return D + dt.timedelta(days=n)


def table(spark, name, rows):
    schema = SHOP_TABLES[name]
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema) \
        if rows else spark.createDataFrame([], schema)


def coupon(spark, rows):
    return table(spark, "coupon_use", rows)


def test_coupon_used_on_a_later_day_counts_as_used(spark):
    # Claim 1 taken on D-2 and used on D: the extract of D holds it with all its times.
    rows = [(1, 5, 9, 100, "1403", ts(days(-2)), ts(D, 9), ts(D, 10), D),
            (2, 5, 9, None, "1401", ts(D, 8), None, None, D)]
    out = daily.coupon_daily(coupon(spark, rows), D, D).collect()
    assert [(r.get_count, r.using_count, r.used_count) for r in out] == [(1, 1, 1)]
    lit = daily.coupon_daily(coupon(spark, rows), D, D, literal=True).collect()
    assert [(r.get_count, r.using_count, r.used_count) for r in lit] == [(1, 0, 0)]


def _order(i, user, created, status, dt_):
    return (i, Decimal("10.00"), status, user, f"t{i}", created, None, 1, Decimal("0.00"),
            Decimal("10.00"), Decimal("0.00"), dt_)


def _line(i, order, sku, created, dt_, num=1):
    return (i, order, 7, sku, "sku", Decimal("10.00"), num, created, dt_)


def _payment(i, order, paid, dt_):
    return (i, f"t{order}", order, 7, "a", Decimal("10.00"), "s", "1101", paid, dt_)


def test_payment_just_after_midnight_counts_for_the_paid_day(spark):
    # Order 1 created 23:50 on D-1 (lines extracted on D-1), paid 00:10 on D.
    orders = table(spark, "order_info", [_order(1, 7, ts(days(-1), 23, 50), "1001", days(-1)),
                                         _order(1, 7, ts(days(-1), 23, 50), "1002", D)])
    lines = table(spark, "order_detail", [_line(11, 1, 3, ts(days(-1), 23, 50), days(-1), 2)])
    pays = table(spark, "payment_info", [_payment(21, 1, ts(D, 0, 10), D)])
    empty = {n: table(spark, n, []) for n in ("order_refund_info", "cart_info", "favor_info",
                                             "comment_info")}
    out = daily.sku_daily(lines, orders, pays, empty["order_refund_info"], empty["cart_info"],
                          empty["favor_info"], empty["comment_info"], D, D).collect()
    assert [(r.sku_id, r.payment_count, r.payment_num) for r in out] == [(3, 1, 2)]
    # With no look-back the line of D-1 is not found.
    none = daily.sku_daily(lines, orders, pays, empty["order_refund_info"], empty["cart_info"],
                           empty["favor_info"], empty["comment_info"], D, D,
                           lookback_days=0).collect()
    assert none == []


def test_payment_without_that_days_order_row_is_dropped(spark):
    orders = table(spark, "order_info", [_order(1, 7, ts(days(-1)), "1001", days(-1))])
    pays = table(spark, "payment_info", [_payment(21, 1, ts(D), D)])
    assert model.fact_payment(pays, orders, D).count() == 0


def test_trailing_and_lifetime_windows(spark):
    rows = [(7, 0, 0, Decimal(0), 1, Decimal(5), 0, Decimal(0), d)
            for d in (days(-31), days(-30), D, days(1))]
    ud = spark.createDataFrame(rows, "user_id bigint, login_count bigint, cart_count bigint, "
                                     "cart_amount decimal(38,2), order_count bigint, "
                                     "order_amount decimal(38,2), payment_count bigint, "
                                     "payment_amount decimal(38,2), dt date")
    t = topics.user_topic(ud, D).first()
    assert (t.order_last_30d_count, t.order_count, t.order_date_last) == (2, 3, D)
    assert float(t.order_last_30d_amount) == 10.0


def test_status_written_twice_keeps_the_later_time(spark):
    log = spark.createDataFrame(
        [(1, 5, "1002", ts(D, 10), D), (2, 5, "1002", ts(D, 10, 5), D), (3, 5, "1009", ts(D), D)],
        SHOP_TABLES["order_status_log"])
    r = model.order_milestones(log).first()
    assert r.payment_time == ts(D, 10, 5) and r.create_time is None


def test_order_without_creation_status_lands_in_its_own_creation_day(spark):
    orders = table(spark, "order_info", [_order(1, 7, ts(days(-3)), "1002", D)])
    log = spark.createDataFrame([(1, 1, "1002", ts(D), D)], SHOP_TABLES["order_status_log"])
    r = model.merge_orders(orders, log, D).first()
    assert r.part_date == days(-3) and r.create_time is None and r.payment_time == ts(D)


def test_null_device_is_one_topic_row(spark):
    dd = spark.createDataFrame([(None, 1, days(-1)), (None, 2, D), ("a", 1, D)],
                               "mid_id string, login_count bigint, dt date")
    for c in DEVICE_ATTRIBUTES:
        dd = dd.withColumn(c, F.lit(""))
    closed = topics.device_topic(dd, D).collect()
    assert sorted((r.mid_id or "", r.login_count) for r in closed) == [("", 3), ("a", 1)]
    prev = topics.device_topic(dd, days(-1)).drop("dt")
    folded = topics.fold_device_topic(prev, dd, D).collect()
    assert sorted((r.mid_id or "", r.login_count, r.login_date_first) for r in folded) == \
        [("", 3, days(-1)), ("a", 1, D)]


def test_campaign_with_two_rules_counts_once(spark):
    infos = spark.createDataFrame(
        [(1, "c1", "3101", ts(days(-9)), ts(days(9)), ts(days(-9)),
          [(Decimal(100), 1, Decimal(10), None, 1), None, (Decimal(200), 2, Decimal(30), None, 2)], D),
         (2, "c2", "3101", ts(days(-9)), ts(days(9)), ts(days(-9)), [], D),
         (3, "c3", "3101", ts(days(-9)), ts(days(9)), ts(days(-9)), None, D)],
        "id bigint, activity_name string, activity_type string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, create_time timestamp_ntz, rules array<struct<condition_amount: decimal(16,2), "
        "condition_num: bigint, benefit_amount: decimal(16,2), benefit_discount: decimal(16,2), benefit_level: bigint>>, "
        "dt date")
    dims = model.dim_activity(infos, D)
    assert sorted((r.id, r.benefit_level or 0) for r in dims.collect()) == [(1, 1), (1, 2), (2, 0), (3, 0)]
    orders = spark.createDataFrame(
        [(1, ts(days(-1)), ts(days(-1), 13)), (2, ts(D), ts(D, 13))],
        "id bigint, create_time timestamp_ntz, payment_time timestamp_ntz")
    links = spark.createDataFrame([(1, 1), (2, 1)], "order_id bigint, activity_id bigint")
    per_day = daily.activity_daily(orders, links, dims, days(-1), D)
    rows = sorted((r.dt, r.order_count, r.payment_count) for r in per_day.collect())
    assert rows == [(days(-1), 1, 1), (D, 1, 1)]
    topic = topics.activity_topic(per_day, D).collect()
    assert [(r.order_count, r.payment_count, r.order_day_count) for r in topic] == [(2, 2, 1)]


def test_repeat_buyer_with_two_lines_of_one_brand(spark):
    sale = spark.createDataFrame(
        [(7, 1, 4, 11, 1, D), (7, 2, 4, 12, 1, D), (8, 1, 4, 11, 1, D)],
        "user_id bigint, sku_id bigint, sku_tm_id bigint, sku_category3_id bigint, order_count bigint, dt date")
    dim = spark.createDataFrame([(11, 0, "c0"), (12, 0, "c0")],
                                "category3_id bigint, category1_id bigint, category1_name string")
    r = reports.brand_repurchase(sale, dim, D).first()
    assert (r.buycount, r.buy_twice_last, r.buy_twice_last_ratio) == (2, 1, 0.5)


def test_merge_rewrites_touched_partitions_whole(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = [(1, 5, 9, None, "1401", ts(days(-1), 8), None, None, days(-1)),
             (2, 5, 9, None, "1401", ts(days(-1), 9), None, None, days(-1)),
             (3, 6, 9, None, "1401", ts(days(-5), 9), None, None, days(-1))]
    change = [(1, 5, 9, 100, "1403", ts(days(-1), 8), ts(D, 9), ts(D, 10), D)]
    raw = table(spark, "coupon_use", first + change)
    wh.write_days(raw, "raw/coupon_use")
    jobs.merge_coupon_use_step(wh, days(-1))
    jobs.merge_coupon_use_step(wh, D)
    got = {r.id: (r.coupon_status, r.part_date) for r in
           wh.read("dwd/merge_coupon_use", column="part_date").collect()}
    assert got == {1: ("1403", days(-1)), 2: ("1401", days(-1)), 3: ("1401", days(-5))}


def claims(spark, *rows):
    return table(spark, "coupon_use", [(i, 5, 9, None, status, ts(got, 8), None, None, dt) for i, status, got, dt in rows])


def test_rerunning_an_older_day_keeps_newer_claim_states(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = days(-2)
    wh.write_days(claims(spark, (1, "1401", first, first), (1, "1402", first, days(-1)), (1, "1403", first, D)), "raw/coupon_use")
    for day in (first, days(-1), D, days(-1)):
        jobs.merge_coupon_use_step(wh, day)
    assert [r.coupon_status for r in wh.read("dwd/merge_coupon_use", column="part_date").collect()] == ["1403"]


def test_late_bootstrap_completes_accumulating_facts_and_later_snapshots(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    users = table(spark, "user_info", [(1, "a", None, "F", None, "1", ts(days(-1)), None, days(-1)),
                                       (2, "b", None, "M", None, "1", ts(D), None, D)])
    wh.write_days(users.where(F.col("dt") == F.lit(D)), "raw/user_info")
    wh.write_days(claims(spark, (2, "1401", D, D)), "raw/coupon_use")
    jobs.store_user_history(wh, D)
    jobs.merge_coupon_use_step(wh, D)
    wh.write_days(users, "raw/user_info")
    wh.write_days(claims(spark, (1, "1401", days(-1), days(-1))), "raw/coupon_use")
    jobs.store_user_history(wh, days(-1))
    jobs.merge_coupon_use_step(wh, days(-1))
    assert wh.read_day("dwd/user_history", D).count() == 2
    assert {r.id for r in wh.read("dwd/merge_coupon_use", column="part_date").collect()} == {1, 2}


def test_accumulating_fact_without_rows_takes_the_next_day(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.write_days(claims(spark, (1, "1401", D, D)), "raw/coupon_use")
    jobs.merge_coupon_use_step(wh, days(-1))
    jobs.merge_coupon_use_step(wh, D)
    assert wh.read("dwd/merge_coupon_use", column="part_date").count() == 1


def test_order_that_moves_to_another_partition_is_stored_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    order = (1, Decimal(5), "1001", 7, "t", ts(days(-1), 23), None, 3, Decimal(0), Decimal(5), Decimal(0))
    wh.write_days(table(spark, "order_info", [(*order, days(-1)), (*order, D)]), "raw/order_info")
    wh.write_days(table(spark, "order_status_log", [(1, 1, "1001", ts(days(-1), 23), days(-1)), (2, 1, "1001", ts(D, 0), D)]),
                  "raw/order_status_log")
    jobs.merge_orders_step(wh, days(-1))
    jobs.merge_orders_step(wh, D)
    assert [r.part_date for r in wh.read("dwd/merge_orders", column="part_date").collect()] == [D]


def order_rows(spark, *rows):
    """Orders given as (id, creation time, status, extract day)."""
    return table(spark, "order_info", [(i, Decimal(5), status, 7, "t", made, None, 3, Decimal(0), Decimal(5), Decimal(0), dt)
                                       for i, made, status, dt in rows])


def test_merged_orders_open_only_the_partitions_of_changed_orders(spark):
    """Order 3 was logged as created on the day after its row's creation time, and lies in that day's partition."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    old, eve, before = days(-9), days(-1), days(-2)
    late = ts(before, 23)
    wh.write_days(order_rows(spark, (1, ts(old), "1001", old), (2, ts(eve), "1001", eve), (3, late, "1001", eve),
                             (2, ts(eve), "1002", D), (3, late, "1002", D)), "raw/order_info")
    log = [(1, 1, "1001", ts(old), old), (2, 2, "1001", ts(eve), eve), (3, 3, "1001", ts(eve, 0), eve),
           (4, 2, "1002", ts(D, 9), D), (5, 3, "1002", ts(D, 9), D)]
    wh.write_days(table(spark, "order_status_log", log), "raw/order_status_log")
    jobs.merge_orders_step(wh, eve)
    untouched = pathlib.Path(wh.path("dwd/merge_orders"), f"part_date={old}")
    whole = {f: f.read_bytes() for f in untouched.glob("*.parquet")}
    for f in untouched.iterdir():  # unreadable from now on
        f.write_bytes(b"damaged") if f in whole else f.unlink()
    jobs.merge_orders_step(wh, D)
    wh.write_day(table(spark, "order_status_log", log[4:]), "raw/order_status_log", D)
    jobs.merge_orders_step(wh, D)  # a retry after the log of D was corrected: order 2 has no status rows any more
    for f, content in whole.items():
        f.write_bytes(content)
    got = {r.id: (r.order_status, r.part_date) for r in wh.read("dwd/merge_orders", column="part_date").collect()}
    assert got == {1: ("1001", old), 2: ("1001", eve), 3: ("1002", eve)}


def test_retry_of_a_day_clears_partitions_that_it_had_filled(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.write_days(claims(spark, (1, "1401", days(-1), days(-1)), (2, "1401", D, D)), "raw/coupon_use")
    jobs.merge_coupon_use_step(wh, days(-1))
    jobs.merge_coupon_use_step(wh, D)
    wh.write_day(claims(spark, (1, "1402", days(-1), D)), "raw/coupon_use", D)
    jobs.merge_coupon_use_step(wh, D)
    rows = wh.read("dwd/merge_coupon_use", column="part_date").collect()
    assert [(r.id, r.coupon_status) for r in rows] == [(1, "1402")]


def test_line_of_an_order_paid_twice_counts_once(spark):
    lines = table(spark, "order_detail", [(1, 1, 7, 3, "s", Decimal(5), 2, ts(D), D)])
    orders = table(spark, "order_info", [(1, Decimal(5), "1002", 7, "t", ts(D), None, 3, Decimal(0), Decimal(5), Decimal(0), D)])
    pays = table(spark, "payment_info", [(i, "t", 1, 7, "a", Decimal(5), "s", "1101", ts(D, 9), D) for i in (1, 2)])
    assert daily.paid_lines(lines, orders, pays, D, D).count() == 1
