"""Daily stage jobs over a warehouse, and the daily chain that runs them in order.

Stages for business day D, in dependency order:

1. ``shop_extract_day``   landed shop extracts -> ``raw/<table>`` partition D
2. ``log_detail_day``     landed log lines -> launch, base-event and ten typed event tables
3. ``shop_detail_day``    raw extracts -> day facts, snapshots, user history, accumulating facts
4. ``summary_day``        detail -> five daily summaries
5. ``topic_day``          snapshot D-1 + summaries of D -> topic snapshots for D
6. ``report_day``         topics and summaries -> eighteen report histories, rows of D

Each stage replaces exactly what it owns for D, so rerunning a day leaves the
same tables. Each returns ``(table_name, rows)``: the row counts of what it
wrote, read back from storage. Multi-day ``*_days`` variants write a range in
one job each and serve bootstraps into an empty warehouse.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import shift, week_start
from martflow.operators import daily, events, history, logs, model, reports, snapshots, topics
from martflow.plans.catalog import store_catalog_day
from martflow.schemas import SHOP_TABLES
from martflow.sources.tables import read_input, schema_problems
from martflow.sources.warehouse import Warehouse

REPORTS = ["active_devices", "new_devices", "silent_devices", "returning_devices",
           "churned_devices", "device_retention", "consecutive_weeks", "consecutive_days",
           "member_summary", "conversion_funnel", "product_counts", "top_sales", "top_favorited",
           "top_carted", "top_refund_rate", "top_bad_reviews", "order_summary", "payment_summary"]
STAGES = ["shop_extract_day", "log_detail_day", "shop_detail_day", "summary_day", "topic_day", "report_day"]
TOPICS = ["device_topic", "user_topic", "sku_topic", "coupon_topic"]


class SchemaMismatch(ValueError):
    pass


class MissingState(RuntimeError):
    pass


def _raw(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(f"raw/{name}")


def together(calls: list[Callable[[], object]], workers: int = 8) -> None:
    """Run independent writes as concurrent Spark jobs from driver threads.

    Each call is one job over its own inputs and outputs, so the scheduler can
    overlap them instead of leaving the cluster idle between small jobs. The
    first failure is raised after all calls finish; the stage is then rerun
    whole, which every stage allows.
    """
    if not calls:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


# ---------------------------------------------------------------- 1. extracts


def _checked_inputs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """All shop extracts, failing before anything is written if one breaks its declared schema."""
    frames, problems = {}, {}
    for name, schema in SHOP_TABLES.items():
        df = read_input(spark, source, name)
        bad = schema_problems(df.schema, schema)
        if bad:
            problems[name] = bad
        frames[name] = df
    if problems:
        raise SchemaMismatch(f"shop extracts do not match their declared schemas: {problems}")
    return frames


def shop_extract_day(spark: SparkSession, source: str, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Write partition D of the eleven raw shop tables."""
    frames = _checked_inputs(spark, source)
    together([lambda n=n, df=df: wh.write_day(df.where(F.col("dt") == F.lit(day)), f"raw/{n}", day)
              for n, df in frames.items()])
    return wh.row_counts([(n, f"raw/{n}") for n in frames], day)


def shop_extract_days(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date,
                      last: _dt.date) -> None:
    """Bootstrap: write every partition in [first, last] of the raw shop tables."""
    frames = _checked_inputs(spark, source)
    together([lambda n=n, df=df: wh.write_days(
        df.where(F.col("dt").between(F.lit(first), F.lit(last))), f"raw/{n}")
        for n, df in frames.items()])


def shop_extract_range(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date,
                       last: _dt.date) -> None:
    """Every partition in [first, last] of the raw shop tables, as single days store them."""
    frames = _checked_inputs(spark, source)
    together([lambda n=n, df=df: wh.write_range(
        df.where(F.col("dt").between(F.lit(first), F.lit(last))), f"raw/{n}", first, last)
        for n, df in frames.items()])


# ---------------------------------------------------------------- 2. log detail

LOG_TABLES = ["parse_launches", "explode_events", *events.EVENT_TABLES.values()]


def _base_events(lines: DataFrame) -> DataFrame:
    """Base events with their type; names come from the log text, so unknown ones share the type ``other``."""
    name = F.col("event_name")
    return logs.explode_events(lines).withColumn(
        "event_type", F.when(name.isin(list(events.EVENT_TABLES)), name).otherwise("other"))


def day_lines(spark: SparkSession, source: str, day: _dt.date) -> DataFrame:
    """Landed lines of D, dealt out to all cores: one day often lies in a single part of the landed file."""
    lines = read_input(spark, source, "app_log").where(F.col("dt") == F.lit(day))
    return lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def log_detail_day(spark: SparkSession, source: str, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Launch table, base event table and ten typed event tables for arrival day D.

    Base events are written first, split by event type inside the day, and
    read back: each typed table reads only its own type's files instead
    of re-parsing the envelopes or rescanning the whole day.
    """
    lines = day_lines(spark, source, day)
    parsed = _base_events(lines)
    together([
        lambda: wh.write_day(logs.parse_launches(lines).hint("rebalance"), "dwd/parse_launches", day),
        lambda: wh.write_day(parsed, "dwd/explode_events", day, partition_by=["event_type"])])
    base = wh.read_day("dwd/explode_events", day, schema=parsed.drop("dt").schema)
    # The filter on the type prunes to that type's folder of the day.
    together([lambda n=n, t=t: wh.write_day(
        events.event_table(base.where(F.col("event_type") == n), n), f"dwd/{t}", day)
              for n, t in events.EVENT_TABLES.items()])
    return wh.row_counts([(t, f"dwd/{t}") for t in LOG_TABLES], day)


def log_detail_days(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date,
                    last: _dt.date) -> None:
    """Bootstrap: launches of every arrival day in [first, last] in one job."""
    lines = read_input(spark, source, "app_log").where(
        F.col("dt").between(F.lit(first), F.lit(last)))
    wh.write_days(logs.parse_launches(lines), "dwd/parse_launches")


def log_detail_range(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date,
                     last: _dt.date) -> None:
    """All log tables of every arrival day in [first, last], one job per table."""
    lines = read_input(spark, source, "app_log").where(
        F.col("dt").between(F.lit(first), F.lit(last)))
    parsed = _base_events(lines)
    together([
        lambda: wh.write_range(logs.parse_launches(lines), "dwd/parse_launches", first, last),
        lambda: wh.write_range(parsed, "dwd/explode_events", first, last, ("event_type",))])
    base = wh.read("dwd/explode_events", parsed.schema).where(F.col("dt").between(F.lit(first), F.lit(last)))
    together([lambda n=n, t=t: wh.write_range(
        events.event_table(base.where(F.col("event_type") == n), n), f"dwd/{t}", first, last)
              for n, t in events.EVENT_TABLES.items()])


# ---------------------------------------------------------------- 3. shop detail

DETAIL_TABLES = ["fact_order_detail", "fact_payment", "fact_refund", "fact_review",
                 "fact_cart_snapshot", "fact_favorite_snapshot", "user_history",
                 "merge_coupon_use", "merge_orders"]


def store_user_history(wh: Warehouse, day: _dt.date) -> None:
    """The history snapshot of D, folded from that of D-1 or else built from all raw days.

    Later snapshots were folded from what D held before, so they are built again.
    """
    prev = shift(day, -1)
    if wh.is_done("user_history", prev):
        versions = model.fold_user_history(wh.read_day("dwd/user_history", prev).drop("dt"),
                                          _raw(wh, "user_info"), day)
    else:
        versions = model.user_history(_raw(wh, "user_info"), day)
    wh.write_day(versions, "dwd/user_history", day)
    wh.mark_done("user_history", day)
    for later in wh.done_days("user_history"):
        if later > day:
            wh.write_day(model.user_history(_raw(wh, "user_info"), later), "dwd/user_history", later)


def _kept_rows(wh: Warehouse, fact: str) -> str:
    return wh.path(f"_previous/{fact}")


def _keep_for_retry(wh: Warehouse, fact: str, day: _dt.date | None, old: DataFrame, dates: list[_dt.date]) -> None:
    """Keep the rows ``old`` that the partitions ``dates`` hold before D changes them; without a day, keep nothing.

    Rows without an id name the partitions, so that empty ones are known too, and one without a partition names D.
    """
    named = wh.spark.createDataFrame([(d,) for d in [None, *dates]], "part_date date")
    (old.unionByName(named, allowMissingColumns=True).withColumn("changed_on", F.lit(day).cast("date"))
     .write.mode("overwrite").parquet(_kept_rows(wh, fact)))


def _undo(wh: Warehouse, fact: str, day: _dt.date) -> bool:
    """Put back what the partitions that D changed held before; False if another day changed the fact last."""
    if not wh.exists(f"{_kept_rows(wh, fact)}/_SUCCESS"):
        return False
    kept = wh.spark.read.parquet(_kept_rows(wh, fact)).where(F.col("changed_on") == F.lit(day)).drop("changed_on")
    held = {r.part_date: r.rows for r in kept.groupBy("part_date").agg(F.count("id").alias("rows")).collect()}
    if not held:
        return False
    wh.write_days(kept.where("id IS NOT NULL"), f"dwd/{fact}", column="part_date")
    for date, rows in held.items():
        if date and not rows:
            wh.write_day(kept.where(F.lit(False)), f"dwd/{fact}", date, column="part_date")
    return True


def _extends(wh: Warehouse, fact: str, day: _dt.date) -> bool:
    """Whether D can be folded into an accumulating fact, which then holds its state as of D-1.

    That is so if D-1 is the last day it holds, or D is and its changes can be undone. A write of D that stopped
    half-way is undone as well.
    """
    done = wh.done_days(fact)
    if not done or done[-1] not in (shift(day, -1), day):
        return False
    return _undo(wh, fact, day) or done[-1] != day


def _rebuild_until(wh: Warehouse, stage: str, day: _dt.date) -> _dt.date:
    """The day up to which a fact that cannot be folded is rebuilt: D or the last day it holds."""
    return max([day, *wh.done_days(stage)[-1:]])


def _dates(df: DataFrame, *columns: Column | str) -> list[_dt.date]:
    """Distinct partition dates named by one day's changes: at most one per calendar day and column."""
    named = df.select(F.explode(F.array(*columns)).alias("d")).where("d IS NOT NULL").distinct()
    return sorted(r.d for r in named.collect())


def merge_coupon_use_step(wh: Warehouse, day: _dt.date) -> None:
    """Bring the coupon-claim fact to its state as of D, reading and rewriting only the partitions D's claims name."""
    fact, table = "merge_coupon_use", "dwd/merge_coupon_use"
    changes = wh.read_days("raw/coupon_use", day, day)
    if not _extends(wh, fact, day):
        merged = wh.stage(model.merge_coupon_use(_raw(wh, "coupon_use"), _rebuild_until(wh, fact, day)), fact, day)
        _keep_for_retry(wh, fact, None, merged.where(F.lit(False)), [])
        wh.replace(merged, table, column="part_date")
    else:
        touched = _dates(changes, F.to_date("get_time"))
        layout = model.merge_coupon_use(_raw(wh, "coupon_use"), day).schema
        old = wh.read_dates(table, touched, column="part_date", schema=layout)
        merged = wh.stage(model.fold_coupon_use(old.drop("part_date"), changes), fact, day)
        _keep_for_retry(wh, fact, day, old, touched)
        wh.write_days(merged, table, column="part_date")
    wh.mark_done(fact, day)


def merge_orders_step(wh: Warehouse, day: _dt.date) -> None:
    """Bring the order fact to its state as of D, reading and rewriting only the partitions D's orders lie in.

    An order lies in the partition of its row's creation time, which never changes, unless its creation status was
    logged on another date. The few orders of that kind are listed with their partition in ``dwd/displaced_orders``,
    one part for each day that changed them, so no other partition has to be searched for them.
    """
    fact, table, displaced = "merge_orders", "dwd/merge_orders", "dwd/displaced_orders"
    if not wh.exists(wh.path(displaced)) or not _extends(wh, fact, day):
        until = _rebuild_until(wh, fact, day)
        orders, log = (_raw(wh, t).where(F.col("dt") <= F.lit(until)) for t in ("order_info", "order_status_log"))
        merged = wh.stage(model.merge_orders(orders, log, until), fact, day)
        _keep_for_retry(wh, fact, None, merged.where(F.lit(False)), [])
        wh.replace(merged, table, column="part_date")
        wh.write_day(model.displaced_orders(merged, model.order_changes(orders, log)), displaced, until)
    else:
        changes = wh.stage(model.order_changes(wh.read_days("raw/order_info", day, day),
                                               wh.read_days("raw/order_status_log", day, day)), "order_changes", day)
        listed = wh.read(displaced).join(changes.select("id"), "id", "left_semi")
        touched = sorted({*_dates(changes, F.to_date("create_time"), F.to_date("order_create_time")),
                          *_dates(listed, "part_date")})
        layout = model.merge_orders(_raw(wh, "order_info"), _raw(wh, "order_status_log"), day).schema
        old = wh.read_dates(table, touched, column="part_date", schema=layout)
        merged = wh.stage(model.fold_orders(old, changes), fact, day)
        _keep_for_retry(wh, fact, day, old, touched)
        wh.write_day(model.displaced_orders(merged, changes), displaced, day)
        emptied = {*_dates(old, "part_date")} - {*_dates(merged, "part_date")}
        wh.write_days(merged, table, column="part_date")
        for date in emptied:
            wh.write_day(merged.where(F.lit(False)), table, date, column="part_date")
    wh.mark_done(fact, day)


def _facts(wh: Warehouse, first: _dt.date, last: _dt.date) -> dict[str, DataFrame]:
    """The facts and snapshots of every day in [first, last]."""
    raw = {n: wh.read_days(f"raw/{n}", first, last) for n in SHOP_TABLES}
    return {
        "fact_order_detail": model.fact_order_detail(raw["order_detail"], raw["order_info"], first, last),
        "fact_payment": model.fact_payment(raw["payment_info"], raw["order_info"], first, last),
        "fact_refund": model.fact_refund(raw["order_refund_info"], first, last),
        "fact_review": model.fact_review(raw["comment_info"], first, last),
        "fact_cart_snapshot": model.fact_cart_snapshot(raw["cart_info"], first, last),
        "fact_favorite_snapshot": model.fact_favorite_snapshot(raw["favor_info"], first, last),
    }


def shop_detail_range(wh: Warehouse, first: _dt.date, last: _dt.date) -> None:
    """The detail layer of every day in [first, last], one job per table.

    The accumulating facts are brought to their state as of ``last``.
    """
    def store_history() -> None:
        versions = model.user_history(_raw(wh, "user_info"), last)
        wh.write_range(model.user_history_days(versions, first, last), "dwd/user_history", first, last)
        for i in range((last - first).days + 1):
            wh.mark_done("user_history", shift(first, i))

    together([lambda t=t, df=df: wh.write_range(df, f"dwd/{t}", first, last) for t, df in _facts(wh, first, last).items()]
             + [store_history, lambda: merge_coupon_use_step(wh, last), lambda: merge_orders_step(wh, last)])


def shop_detail_day(spark: SparkSession, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Day facts and snapshots as partition D, the user-history snapshot for D, and the two
    accumulating facts with every touched partition rewritten whole.

    On an empty warehouse, history and accumulating facts are built in one
    pass from every raw day up to D.
    """
    together([lambda t=t, df=df: wh.write_day(df, f"dwd/{t}", day) for t, df in _facts(wh, day, day).items()]
             + [lambda: store_user_history(wh, day), lambda: merge_coupon_use_step(wh, day),
                lambda: merge_orders_step(wh, day)])
    return wh.row_counts([(t, f"dwd/{t}") for t in DETAIL_TABLES[:7]], day).unionByName(
        wh.row_counts([(t, f"dwd/{t}") for t in DETAIL_TABLES[7:]]))


# ---------------------------------------------------------------- 4. summaries

SUMMARY_TABLES = ["device_daily", "user_daily", "sku_daily", "coupon_daily", "sale_detail_daily"]


def _summaries(wh: Warehouse, first: _dt.date, last: _dt.date) -> dict[str, DataFrame]:
    """The five summaries for [first, last], reading only the partitions they need
    (order lines and orders of the day before, for payments)."""
    lo = shift(first, -1)
    raw = {n: wh.read_days(f"raw/{n}", lo, last) for n in SHOP_TABLES}
    launches = wh.read_days("dwd/parse_launches", first, last)
    history = wh.read_day("dwd/user_history", last).drop("dt")
    return {
        "device_daily": daily.device_daily(launches),
        "user_daily": daily.user_daily(launches, raw["cart_info"], raw["order_info"],
                                       raw["payment_info"], first, last),
        "sku_daily": daily.sku_daily(raw["order_detail"], raw["order_info"], raw["payment_info"],
                                     raw["order_refund_info"], raw["cart_info"],
                                     raw["favor_info"], raw["comment_info"], first, last),
        "coupon_daily": daily.coupon_daily(raw["coupon_use"], first, last),
        "sale_detail_daily": daily.sale_detail_daily(raw["order_detail"], history,
                                                     raw["sku_info"], first, last),
    }


def summary_day(spark: SparkSession, wh: Warehouse, day: _dt.date) -> DataFrame:
    together([lambda n=n, df=df: wh.write_day(df, f"dws/{n}", day)
              for n, df in _summaries(wh, day, day).items()])
    return wh.row_counts([(t, f"dws/{t}") for t in SUMMARY_TABLES], day)


def summary_days(wh: Warehouse, first: _dt.date, last: _dt.date) -> None:
    """Bootstrap: every summary partition in [first, last], one job per table.

    User versions valid on each day are the same in the history as of
    ``last``, so one history snapshot serves the whole range.
    """
    together([lambda n=n, df=df: wh.write_days(df, f"dws/{n}")
              for n, df in _summaries(wh, first, last).items()])


def summary_range(wh: Warehouse, first: _dt.date, last: _dt.date) -> None:
    """Every summary of every day in [first, last], as single days store them."""
    together([lambda n=n, df=df: wh.write_range(df, f"dws/{n}", first, last)
              for n, df in _summaries(wh, first, last).items()])


# ---------------------------------------------------------------- 5. topics


def _closed_topics(wh: Warehouse, day: _dt.date) -> dict[str, DataFrame]:
    dws = {t: wh.read(f"dws/{t}").where(F.col("dt") <= F.lit(day)) for t in SUMMARY_TABLES}
    return {
        "device_topic": topics.device_topic(dws["device_daily"], day),
        "user_topic": topics.user_topic(dws["user_daily"], day),
        "sku_topic": topics.sku_topic(dws["sku_daily"], _raw(wh, "sku_info"), day),
        "coupon_topic": topics.coupon_topic(dws["coupon_daily"], day),
    }


def topic_bootstrap(spark: SparkSession, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Topic snapshots for D straight from every stored daily summary up to D."""
    together([lambda n=n, df=df: wh.write_day(df.drop("dt"), f"dwt/{n}", day)
              for n, df in _closed_topics(wh, day).items()])
    return wh.row_counts([(t, f"dwt/{t}") for t in TOPICS], day)


def topic_day(spark: SparkSession, wh: Warehouse, day: _dt.date, first_day: _dt.date
              ) -> DataFrame:
    """Fold D's summaries into the snapshots of D-1; the first window day starts empty."""
    prev_day = shift(day, -1)
    prev = {}
    for t in TOPICS:
        if wh.has_day(f"dwt/{t}", prev_day):
            prev[t] = wh.read_day(f"dwt/{t}", prev_day).drop("dt")
        elif day <= first_day:
            prev[t] = None
        else:
            raise MissingState(f"snapshot {t} for {prev_day} is missing; run topic_day for it "
                               f"or topic_bootstrap first")
    trailing_from = shift(day, -topics.TRAILING_DAYS)
    recent = {t: wh.read_days(f"dws/{t}", trailing_from, day) for t in ("user_daily", "sku_daily")}
    today = {t: wh.read_day(f"dws/{t}", day) for t in ("device_daily", "coupon_daily")} \
        | {t: df.where(F.col("dt") == F.lit(day)) for t, df in recent.items()}
    empty = {t: df.where(F.lit(False)) for t, df in _closed_topics(wh, day).items()} \
        if any(p is None for p in prev.values()) else {}

    def base(t: str) -> DataFrame:
        return prev[t] if prev[t] is not None else empty[t].drop("dt")

    out = {
        "device_topic": topics.fold_device_topic(base("device_topic"), today["device_daily"], day),
        "user_topic": topics.fold_user_topic(base("user_topic"), today["user_daily"],
                                             recent["user_daily"], day),
        "sku_topic": topics.fold_sku_topic(base("sku_topic"), today["sku_daily"],
                                           recent["sku_daily"], wh.read_days("raw/sku_info", day, day),
                                           day),
        "coupon_topic": topics.fold_coupon_topic(base("coupon_topic"), today["coupon_daily"], day),
    }
    together([lambda n=n, df=df: wh.write_day(df, f"dwt/{n}", day) for n, df in out.items()])
    return wh.row_counts([(t, f"dwt/{t}") for t in TOPICS], day)


def topic_range(wh: Warehouse, first: _dt.date, last: _dt.date, first_day: _dt.date) -> None:
    """The topic snapshots of every day in [first, last], one job per topic, from those of the day before ``first``."""
    eve = shift(first, -1)
    prev = {t: wh.read_day(f"dwt/{t}", eve) if wh.has_day(f"dwt/{t}", eve) else None for t in TOPICS}
    if first > first_day and None in prev.values():
        raise MissingState(f"topic snapshots for {eve} are missing")
    daily_ = {t: wh.read_days(f"dws/{t}", shift(first, -topics.TRAILING_DAYS), last) for t in SUMMARY_TABLES[:4]}
    out = {
        "device_topic": snapshots.device_topics(daily_["device_daily"], prev["device_topic"], first, last),
        "user_topic": snapshots.user_topics(daily_["user_daily"], prev["user_topic"], first, last),
        "sku_topic": snapshots.sku_topics(daily_["sku_daily"], prev["sku_topic"], wh.read_days("raw/sku_info", first, last), first, last),
        "coupon_topic": snapshots.coupon_topics(daily_["coupon_daily"], prev["coupon_topic"], first, last),
    }
    together([lambda n=n, df=df: wh.write_range(df, f"dwt/{n}", first, last) for n, df in out.items()])


# ---------------------------------------------------------------- 6. reports


def compute_reports(wh: Warehouse, day: _dt.date) -> dict[str, DataFrame]:
    """The eighteen one-day reports for D from stored topics, summaries and facts.

    Only the partitions a report needs are read. The five reports over the
    device topic share one aggregate, staged once, so the snapshot is scanned once.
    """
    w = week_start(day)
    dt_ = {t: wh.read_day(f"dwt/{t}", day) for t in TOPICS}
    streak_days = wh.read_days("dws/device_daily", shift(w, -14), day)
    user_daily = wh.read_day("dws/user_daily", day)
    sku_daily = wh.read_day("dws/sku_daily", day)
    # The first days may have no order yet, and then no file tells the columns.
    layout = model.merge_orders(_raw(wh, "order_info"), _raw(wh, "order_status_log"), day).schema
    orders = wh.read_dates("dwd/merge_orders", [day], column="part_date", schema=layout)
    counts = wh.stage(reports.device_counts(dt_["device_topic"], day), "device_counts", day)
    device = reports.device_snapshot_reports(counts, day)
    return {
        **device,
        "returning_devices": reports.returning_devices(
            dt_["device_topic"],
            streak_days.where(F.col("dt").between(F.lit(shift(w, -7)), F.lit(shift(w, -1)))), day),
        "consecutive_weeks": reports.consecutive_weeks(streak_days, day),
        "consecutive_days": reports.consecutive_days(streak_days, day),
        "member_summary": reports.member_summary(dt_["user_topic"], day),
        "conversion_funnel": reports.conversion_funnel(device["active_devices"], user_daily, day),
        "product_counts": reports.product_counts(dt_["sku_topic"], day),
        "top_sales": reports.top_sales(sku_daily, day),
        "top_favorited": reports.top_favorited(sku_daily, day),
        "top_carted": reports.top_carted(sku_daily, day),
        "top_refund_rate": reports.top_refund_rate(dt_["sku_topic"], day),
        "top_bad_reviews": reports.top_bad_reviews(sku_daily, day),
        "order_summary": reports.order_summary(user_daily, day),
        "payment_summary": reports.payment_summary(user_daily, sku_daily, orders, day),
    }


def report_day(spark: SparkSession, wh: Warehouse, day: _dt.date) -> DataFrame:
    """Store each report's rows for D in its history, replacing earlier rows for D."""
    out = compute_reports(wh, day)
    together([lambda n=n: wh.write_day(out[n], f"ads/{n}", day) for n in REPORTS])
    return wh.row_counts([(r, f"ads/{r}") for r in REPORTS], day)


def report_range(wh: Warehouse, first: _dt.date, last: _dt.date) -> None:
    """Store every report's rows for every day in [first, last], one job per report.

    Devices and members are counted over all stored days, whose rows are one per day and device or user.
    """
    def upto(name: str) -> DataFrame:
        return _raw(wh, name).where(F.col("dt") <= F.lit(last))

    def summaries(name: str) -> DataFrame:
        return wh.read(f"dws/{name}").where(F.col("dt") <= F.lit(last))

    users = summaries("user_daily")
    counts = wh.stage(history.device_reports_range(summaries("device_daily"), shift(first, -3), last), "device_counts", last)
    orders = model.orders_on_creation_day(upto("order_info"), upto("order_status_log"))
    device = history.device_histories(counts, first, last)
    out = device | history.sales_histories(users, wh.read_days("dws/sku_daily", first, last),
                                           wh.read_days("dwt/sku_topic", first, last), orders, first, last) | {
        "member_summary": history.member_summary_history(users, first, last),
        "conversion_funnel": history.conversion_funnel_history(device["active_devices"], users, first, last)}
    together([lambda n=n: wh.write_range(out[n], f"ads/{n}", first, last) for n in REPORTS])


# ---------------------------------------------------------------- the chain


#: Report histories that are exported to the report store.
EXPORTED = ("active_devices", "member_summary", "conversion_funnel")


def export_reports(wh: Warehouse, upsert: Callable[[DataFrame, str], None], names: tuple[str, ...] = EXPORTED) -> None:
    """Hand every stored row of the named report histories to ``upsert(rows, name)``; nothing is computed again."""
    for name in names:
        upsert(wh.read(f"ads/{name}"), name)


def daily_run(spark: SparkSession, source: str, wh: Warehouse, day: _dt.date,
              first_day: _dt.date, resume: bool = True, catalog: bool = False) -> DataFrame:
    """Run the six stages for D in order, recording each completed stage.

    With ``catalog`` a seventh stage stores the product, coupon and campaign tables.

    With ``resume`` a rerun skips stages already completed for D (each stage
    is idempotent, so rerunning them would leave the same tables); a failed
    stage is retried from the start when the chain is run again.
    """
    steps = {
        "shop_extract_day": lambda: shop_extract_day(spark, source, wh, day),
        "log_detail_day": lambda: log_detail_day(spark, source, wh, day),
        "shop_detail_day": lambda: shop_detail_day(spark, wh, day),
        "summary_day": lambda: summary_day(spark, wh, day),
        "topic_day": lambda: topic_day(spark, wh, day, first_day),
        "report_day": lambda: report_day(spark, wh, day),
    }
    if catalog:
        steps["catalog_day"] = lambda: store_catalog_day(spark, source, wh, day)
    for stage in [*STAGES, *(["catalog_day"] if catalog else [])]:
        if resume and wh.is_done(stage, day):
            continue
        steps[stage]()
        wh.mark_done(stage, day)
    wh.mark_done("daily_run", day)
    return wh.read_day("ads/active_devices", day).select(
        "day_count", "wk_count", "mn_count", "is_weekend", "is_monthend", "dt")


#: Days that a backfill prepares together.
BACKFILL_DAYS = 31


def backfill_days(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date,
                  last: _dt.date, first_day: _dt.date) -> DataFrame:
    """Replay the daily chain for each day of [first, last] in order.

    Leaves the tables that ``daily_run`` for each day leaves, but every stage writes up to ``BACKFILL_DAYS`` days
    at once, starting from the state before them. Completed stages are recorded for each day, so a restart after
    a stop continues with the first stage that a day lacks.
    """
    if first > first_day and not wh.has_day("dwt/device_topic", shift(first, -1)):
        raise MissingState(f"no state for {shift(first, -1)}; start at {first_day} or bootstrap")
    day = first
    while day <= last:
        if wh.is_done("daily_run", day):
            day = shift(day, 1)
            continue
        end = min(last, shift(day, BACKFILL_DAYS - 1))
        _backfill(spark, source, wh, day, end, first_day)
        day = shift(end, 1)
    return (wh.read("ads/active_devices")
            .where(F.col("dt").between(F.lit(first), F.lit(last)))
            .select("dt", "day_count", "wk_count", "mn_count", "is_weekend", "is_monthend"))


def _backfill(spark: SparkSession, source: str, wh: Warehouse, first: _dt.date, last: _dt.date,
              first_day: _dt.date) -> None:
    """All stages for every day in [first, last], each from the first day that lacks it."""
    days = [shift(first, i) for i in range((last - first).days + 1)]
    steps = {
        "shop_extract_day": lambda start: shop_extract_range(spark, source, wh, start, last),
        "log_detail_day": lambda start: log_detail_range(spark, source, wh, start, last),
        "shop_detail_day": lambda start: shop_detail_range(wh, start, last),
        "summary_day": lambda start: summary_range(wh, start, last),
        "topic_day": lambda start: topic_range(wh, start, last, first_day),
        "report_day": lambda start: report_range(wh, start, last),
    }
    for stage, step in steps.items():
        missing = [day for day in days if not wh.is_done(stage, day)]
        if not missing:
            continue
        step(missing[0])
        for day in missing:
            wh.mark_done(stage, day)
    for day in days:
        wh.mark_done("daily_run", day)


def bootstrap_until(spark: SparkSession, source: str, wh: Warehouse, first_day: _dt.date,
                    last: _dt.date) -> None:
    """Build every stage's state as of ``last`` in a handful of range jobs, so daily
    folding can start at ``last + 1``: raw extracts, launches, detail (history and
    accumulating facts in one pass), summaries and topic snapshots. Reports of
    earlier days are not needed by later ones and are left to backfills.
    """
    shop_extract_days(spark, source, wh, first_day, last)
    together([lambda: log_detail_days(spark, source, wh, first_day, last),
              lambda: store_user_history(wh, last), lambda: merge_coupon_use_step(wh, last),
              lambda: merge_orders_step(wh, last)])
    summary_days(wh, first_day, last)
    topic_bootstrap(spark, wh, last)
