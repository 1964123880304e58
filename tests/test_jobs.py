"""The daily chain over a warehouse: equal to one-pass results, resumable, idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.functions.dates import shift
from martflow.operators import model, topics
from martflow.plans import jobs, queries as q, stateful
from martflow.plans.inputs import Inputs
from martflow.sources.warehouse import Warehouse
from oracle import rows_of


def same(a, b) -> bool:
    cols = [c for c in a.columns if c != "dt"]
    return rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.collect()], cols)


@pytest.fixture(scope="module")
def chain(spark, sf001):
    """A warehouse bootstrapped up to D-3, then backfilled over [D-2, D]."""
    src = Inputs(spark, sf001)
    first, last = src.bounds
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jobs.bootstrap_until(spark, sf001, wh, first, shift(last, -3))
    result = jobs.backfill_days(spark, sf001, wh, shift(last, -2), last, first).collect()
    return src, wh, first, last, result


def test_backfill_rows_equal_single_day_reports(spark, sf001, chain):
    src, wh, first, last, result = chain
    assert sorted(r.dt for r in result) == [shift(last, -2), shift(last, -1), last]
    for r in result:
        a = q.active_devices(spark, sf001, r.dt).first()
        assert (r.day_count, r.wk_count, r.mn_count, r.is_weekend, r.is_monthend) == \
            (a.day_count, a.wk_count, a.mn_count, a.is_weekend, a.is_monthend)


def test_backfill_leaves_the_tables_of_single_days(spark, sf001, chain):
    src, wh, first, last, _ = chain
    single = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jobs.bootstrap_until(spark, sf001, single, first, shift(last, -3))
    days = [shift(last, -2), shift(last, -1), last]
    for day in days:
        jobs.daily_run(spark, sf001, single, day, first)
    tables = [f"dwd/{t}" for t in [*jobs.LOG_TABLES, *jobs.DETAIL_TABLES[:7]]] + [f"dws/{t}" for t in jobs.SUMMARY_TABLES] \
        + [f"dwt/{t}" for t in jobs.TOPICS] + [f"ads/{t}" for t in jobs.REPORTS]
    for table in tables:
        frames = [w.read(table).where(F.col("dt").isin(days)) for w in (wh, single)]
        assert frames[0].schema == frames[1].schema, table
        found, expected = (rows_of([r.asDict() for r in df.collect()], frames[1].columns) for df in frames)
        assert found == expected, table


def test_a_stopped_backfill_resumes_with_the_first_missing_stage(spark, sf001, monkeypatch):
    first = Inputs(spark, sf001).first_day
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "summary_range", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.backfill_days(spark, sf001, wh, first, shift(first, 1), first)
    monkeypatch.setattr(jobs, "shop_extract_range", lambda *args: pytest.fail("done already"))
    rows = jobs.backfill_days(spark, sf001, wh, first, shift(first, 1), first).collect()
    assert {r.dt: r.mn_count for r in rows} == {d: q.active_devices(spark, sf001, d).first().mn_count for d in (first, shift(first, 1))}


def test_backfill_covers_all_landed_days_by_default(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "backfill_days", lambda spark, root, wh, first, last, opening: (first, last))
    assert stateful.backfill_days(spark, sf001) == Inputs(spark, sf001).bounds


def test_backfill_starts_on_a_first_day_without_orders(spark, sf001):
    first = Inputs(spark, sf001).first_day
    row = stateful.backfill_days(spark, sf001, last=first).first()
    assert (row.dt, row.day_count) == (first, q.active_devices(spark, sf001, first).first().day_count)


def test_folded_snapshots_equal_closed_forms(spark, sf001, chain):
    src, wh, first, last, _ = chain
    assert same(wh.read_day("dwt/device_topic", last), q.device_topic(spark, sf001, last))
    assert same(wh.read_day("dwt/user_topic", last), q.user_topic(spark, sf001, last))
    assert same(wh.read_day("dwt/sku_topic", last), q.sku_topic(spark, sf001, last))
    assert same(wh.read_day("dwt/coupon_topic", last), q.coupon_topic(spark, sf001, last))
    assert same(wh.read_day("dwd/user_history", last), q.user_history(spark, sf001, last))
    assert same(wh.read("dwd/merge_coupon_use", column="part_date"),
                q.merge_coupon_use(spark, sf001, last))
    assert same(wh.read("dwd/merge_orders", column="part_date"), q.merge_orders(spark, sf001, last))


def test_rerun_and_resume_leave_the_same_tables(spark, sf001, chain):
    src, wh, first, last, _ = chain
    tables = ["dwt/device_topic", "dwt/user_topic", "dws/sku_daily", "ads/payment_summary",
              "ads/device_retention"]
    before = {t: wh.read_day(t, last).collect() for t in tables}
    jobs.daily_run(spark, sf001, wh, last, first, resume=False)
    after = {t: wh.read_day(t, last).collect() for t in tables}
    for t in tables:
        assert rows_of([r.asDict() for r in before[t]], wh.read_day(t, last).columns) == \
            rows_of([r.asDict() for r in after[t]], wh.read_day(t, last).columns), t


def test_resume_after_a_stop_between_stages(spark, sf001):
    src = Inputs(spark, sf001)
    first, last = src.bounds
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jobs.bootstrap_until(spark, sf001, wh, first, shift(last, -1))
    jobs.shop_extract_day(spark, sf001, wh, last)
    wh.mark_done("shop_extract_day", last)
    jobs.log_detail_day(spark, sf001, wh, last)  # stopped before recording this stage
    out = jobs.daily_run(spark, sf001, wh, last, first).first()
    a = q.active_devices(spark, sf001, last).first()
    assert (out.day_count, out.wk_count, out.mn_count) == (a.day_count, a.wk_count, a.mn_count)
    assert all(wh.is_done(s, last) for s in jobs.STAGES)


def test_topic_day_needs_previous_snapshot(spark, sf001):
    src = Inputs(spark, sf001)
    first, last = src.bounds
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(jobs.MissingState):
        jobs.topic_day(spark, wh, last, first)


def test_extract_rejects_schema_mismatch_before_writing(spark, sf001):
    bad = tempfile.mkdtemp(prefix="bad-")
    for name in ["order_info", "order_status_log", "order_detail", "payment_info",
                 "order_refund_info", "comment_info", "cart_info", "favor_info", "coupon_use",
                 "user_info", "sku_info"]:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "payment_info":
            df = df.withColumn("total_amount", F.col("total_amount").cast("double"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(jobs.SchemaMismatch, match="payment_info"):
        jobs.shop_extract_day(spark, bad, wh, Inputs(spark, sf001).bounds[1])
    assert not wh.exists(wh.path("raw"))


def test_day_partitions_are_replaced_not_appended(spark, sf001):
    src = Inputs(spark, sf001)
    last = src.bounds[1]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    a = jobs.log_detail_day(spark, sf001, wh, last).collect()
    b = jobs.log_detail_day(spark, sf001, wh, last).collect()
    assert sorted(a) == sorted(b) and len(a) == 12
    assert wh.count_day("dwd/explode_events", last) == q.explode_events(spark, sf001, last).count()


def test_user_history_snapshot_fold_matches_one_pass(spark, sf001):
    src = Inputs(spark, sf001)
    first, last = src.bounds
    users = src.table("user_info")
    prev = model.user_history(users, shift(last, -1))
    assert same(model.fold_user_history(prev, users, last), model.user_history(users, last))
    assert topics.TRAILING_DAYS == 30


def test_a_day_without_landed_rows_runs_through_the_chain(spark, sf001):
    src = Inputs(spark, sf001)
    first, last = src.bounds
    quiet = shift(last, 1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jobs.bootstrap_until(spark, sf001, wh, first, last)
    counts = jobs.log_detail_day(spark, sf001, wh, quiet).collect()
    assert len(counts) == 12 and all(r.rows == 0 for r in counts)
    out = jobs.daily_run(spark, sf001, wh, quiet, first).first()
    assert out.day_count == 0 and out.dt == quiet
    carried = wh.read_day("dwt/device_topic", quiet)
    assert carried.count() == q.device_topic(spark, sf001, last).count()
    assert carried.where(F.col("login_day_count") != 0).count() == 0
