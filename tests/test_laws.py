"""Laws between the two forms of stateful results on the landed test tables.

* Folding days one at a time into a topic equals the closed form over all days.
* SCD2 user history and the accumulating facts folded day by day equal their
  one-pass forms, and user versions never overlap.
* The report range equals the single-day reports for every day.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.operators import history, model, topics
from martflow.plans import queries as q
from martflow.plans.inputs import Inputs
from oracle import rows_of


def same(a, b) -> bool:
    cols = a.columns
    return rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Inputs(spark, sf001)


def _fold_days(src, start_state, start, end, step):
    state = start_state
    d = shift(start, 1)
    while d <= end:
        state = step(state, d).checkpoint()
        d = shift(d, 1)
    return state


def test_device_topic_fold_equals_closed_form(src):
    first, last = src.bounds
    mid = shift(last, -6)
    dd = src.device_daily(None, last).cache()
    start = topics.device_topic(dd, mid).drop("dt")
    folded = _fold_days(src, start, mid, last,
                        lambda s, d: topics.fold_device_topic(s, dd, d).drop("dt"))
    assert same(folded, topics.device_topic(dd, last).drop("dt"))


def test_user_and_sku_and_coupon_topic_folds(src):
    first, last = src.bounds
    mid = shift(last, -4)
    ud = src.user_daily(None, last).cache()
    sd = src.sku_daily(None, last).cache()
    cd = src.coupon_daily(None, last).cache()
    skus = src.table("sku_info")
    u = _fold_days(src, topics.user_topic(ud, mid).drop("dt"), mid, last,
                   lambda s, d: topics.fold_user_topic(s, ud, ud, d).drop("dt"))
    assert same(u, topics.user_topic(ud, last).drop("dt"))
    s_ = _fold_days(src, topics.sku_topic(sd, skus, mid).drop("dt"), mid, last,
                    lambda s, d: topics.fold_sku_topic(s, sd, sd, skus, d).drop("dt"))
    assert same(s_, topics.sku_topic(sd, skus, last).drop("dt"))
    c = _fold_days(src, topics.coupon_topic(cd, mid).drop("dt"), mid, last,
                   lambda s, d: topics.fold_coupon_topic(s, cd, d).drop("dt"))
    assert same(c, topics.coupon_topic(cd, last).drop("dt"))


def test_user_history_fold_and_no_overlap(src):
    first, last = src.bounds
    users = src.table("user_info")
    mid = shift(last, -5)
    folded = _fold_days(src, model.user_history(users, mid), mid, last,
                        lambda s, d: model.fold_user_history(s, users, d))
    closed = model.user_history(users, last)
    assert same(folded, closed)
    w = closed.alias("a").join(closed.alias("b"), "id").where(
        (F.col("a.start_date") < F.col("b.start_date"))
        & (F.col("a.end_date") >= F.col("b.start_date")))
    assert w.count() == 0
    opens = closed.where(F.col("end_date") == F.lit(dt.date(9999, 12, 31))).groupBy("id").count()
    assert opens.where(F.col("count") != 1).count() == 0
    assert opens.count() == closed.select("id").distinct().count()


def test_scd2_new_version_on_change(spark):
    rows = [(1, "a", dt.date(2025, 6, 1)), (1, "a", dt.date(2025, 6, 6))]
    users = spark.createDataFrame(
        [(i, n, None, None, None, "1", None, None, d) for i, n, d in rows],
        "id bigint, name string, birthday date, gender string, email string, user_level string, "
        "create_time timestamp_ntz, operate_time timestamp_ntz, dt date")
    h = sorted((r.start_date, r.end_date) for r in
               model.user_history(users, dt.date(2025, 6, 6)).collect())
    assert h == [(dt.date(2025, 6, 1), dt.date(2025, 6, 5)), (dt.date(2025, 6, 6), dt.date(9999, 12, 31))]


def test_accumulating_facts_fold_equals_closed_form(src):
    first, last = src.bounds
    mid = shift(last, -5)
    cu = src.table("coupon_use")
    state = model.merge_coupon_use(cu, mid).drop("part_date")
    d = shift(mid, 1)
    while d <= last:
        state = model.fold_coupon_use(state, cu.where(F.col("dt") == F.lit(d))) \
            .drop("part_date").checkpoint()
        d = shift(d, 1)
    assert same(state, model.merge_coupon_use(cu, last).drop("part_date"))

    orders, log = src.table("order_info"), src.table("order_status_log")
    ostate = model.merge_orders(orders, log, mid)
    d = shift(mid, 1)
    while d <= last:
        ch = model.order_changes(orders.where(F.col("dt") == F.lit(d)),
                                 log.where(F.col("dt") == F.lit(d)))
        ostate = model.fold_orders(ostate, ch).checkpoint()
        d = shift(d, 1)
    assert same(ostate, model.merge_orders(orders, log, last))


def test_report_range_equals_single_days(spark, sf001, src):
    first, last = src.bounds
    rng = {r.dt: r for r in history.device_reports_range(
        src.device_daily(None, last), first, last).collect()}
    assert sorted(rng) == [shift(first, i) for i in range((last - first).days + 1)]
    for d in (first, shift(first, 6), shift(first, 15), shift(last, -1), last):
        a = q.active_devices(spark, sf001, d).first()
        r = {x.retention_day: x.retention_count for x in q.device_retention(spark, sf001, d).collect()}
        got = rng[d]
        assert (got.day_count, got.wk_count, got.mn_count) == (a.day_count, a.wk_count, a.mn_count)
        assert got.new_mid_count == q.new_devices(spark, sf001, d).first().new_mid_count
        assert got.silent_count == q.silent_devices(spark, sf001, d).first().silent_count
        assert got.back_count == q.returning_devices(spark, sf001, d).first().back_count
        assert got.wastage_count == q.churned_devices(spark, sf001, d).first().wastage_count
        assert got.week_continuity_count == q.consecutive_weeks(spark, sf001, d).first().continuity_count
        assert got.day_continuity_count == q.consecutive_days(spark, sf001, d).first().continuity_count
        assert (got.retained_1d, got.retained_2d, got.retained_3d) == (r[1], r[2], r[3])


def test_approx_active_devices_within_two_percent(spark, sf01):
    src = Inputs(spark, sf01)
    first, last = src.bounds
    for d in (shift(first, 3), shift(first, 12), last):
        est = q.approx_active_devices(spark, sf01, d).first()
        exact = q.active_devices(spark, sf01, d).first()
        for e, x in ((est.day_est, exact.day_count), (est.wk_est, exact.wk_count),
                     (est.mn_est, exact.mn_count)):
            assert (x == 0 and e == 0) or abs(e - x) <= 0.02 * x


def test_churn_scores_beat_chance_on_held_out_devices(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from martflow.operators import churn
    src = Inputs(spark, sf01)
    first, last = src.bounds
    dd = src.device_daily(None, last).cache()
    data = churn.training_set(dd, last)
    part = F.abs(F.hash(F.coalesce(F.col("mid_id"), F.lit("")))) % 5
    train, test = data.where(part != 0), data.where(part == 0)
    model_ = churn.fit_churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model_.transform(test))
    assert auc > 0.6
    scores = churn.device_churn_prediction(dd, last)
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.count() == dd.select("mid_id").distinct().count()
