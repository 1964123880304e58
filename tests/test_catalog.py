"""The stored catalogue tables, lost rows, exports and event tables. All rows written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from martflow.operators import baskets, model, sessions
from martflow.plans import catalog, jobs, reconcile
from martflow.plans.inputs import Inputs
from martflow.sources.export import upsert_by_key, upsert_statement
from martflow.sources.warehouse import Warehouse

D = dt.date(2025, 6, 30)


def same(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(a.columns).collect()))


def test_stored_catalogue_equals_the_queries_after_reruns_and_late_days(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    early = dt.date(2025, 6, 12)
    for day in (D, early, D):
        counts = {r.table_name: r.rows for r in catalog.store_catalog_day(spark, sf001, wh, day).collect()}
    assert set(counts) == set(catalog.CATALOG)
    for name, query in catalog.CATALOG.items():
        stored = {day: wh.read_day(f"catalog/{name}", day, schema=query(spark, sf001, day).drop("dt").schema) for day in (D, early)}
        for day, rows in stored.items():
            assert same(query(spark, sf001, day).withColumn("dt", F.lit(day)), rows), (name, day)
        assert counts[name] == stored[D].count()


def test_sales_of_removed_products_and_categories_count(spark, sf01):
    src = Inputs(spark, sf01)
    sold = src.sale_detail_daily(D.replace(day=1), D)
    buyers = sold.groupBy("user_id", "sku_tm_id", "sku_category3_id").count()
    report = catalog.brand_repurchase(spark, sf01, D)
    known = src.table("base_lookup").where("kind = 'base_category3'").select(F.col("id").alias("sku_category3_id")).distinct()
    brands = {r.sku_tm_id for r in buyers.join(known, "sku_category3_id").select("sku_tm_id").distinct().collect()}
    assert {r.tm_id for r in report.collect()} == brands
    assert report.where("buy_twice_last > buycount or buy_3times_last > buy_twice_last").isEmpty()


def test_lost_rows_are_kept_and_replaced_on_rerun(spark, sf01):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for _ in range(2):
        counts = reconcile.store_lost_rows(spark, sf01, wh, D).collect()
    stored = wh.read_day("quarantine/lost_rows", D).groupBy("check_name").count().collect()
    assert {r.check_name: r["count"] for r in stored} == {r.check_name: r.lost_rows for r in counts if r.lost_rows}


def test_province_of_an_unknown_region_is_dropped(spark):
    provinces = spark.createDataFrame([(1, "P", "01", "XP", 7), (2, "Q", "02", "XQ", 8)],
                                      "id bigint, name string, area_code string, iso_code string, region_id bigint")
    regions = spark.createDataFrame([(7, "north")], "id bigint, region_name string")
    assert [tuple(r) for r in model.dim_province(provinces, regions).collect()] == [(1, "P", "01", "XP", 7, "north")]


def test_stored_events_keep_empty_and_unknown_names(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    events = [{"ett": "1", "en": name, "kv": {"action": "1"}} for name in ("", "display", "a/b", "display")]
    line = "1751270400000|" + json.dumps({"cm": {"mid": "m"}, "ap": "app", "et": events})
    spark.createDataFrame([(line, D)], "line string, dt date").write.parquet(f"{root}/app_log.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    counts = {r.table_name: r.rows for r in jobs.log_detail_day(spark, root, wh, D).collect()}
    assert (counts["explode_events"], counts["display_events"], counts["ad_events"]) == (4, 2, 0)
    fresh = Inputs(spark, root).base_events(D, D)
    assert same(fresh, wh.read_day("dwd/explode_events", D))


def test_export_hands_over_stored_rows_as_they_are(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for day, count in ((dt.date(2025, 6, 29), 5), (D, 6)):
        wh.write_day(spark.createDataFrame([(count, None)], "day_count bigint, share double"), "ads/active_devices", day)
    old = spark.createDataFrame([(dt.date(2025, 6, 28), -1, 0.5), (D, -1, 0.5)], "dt date, day_count bigint, share double")
    upsert_by_key(old, wh.path("store/active_devices"))
    for _ in range(2):
        jobs.export_reports(wh, lambda rows, name: upsert_by_key(rows, wh.path(f"store/{name}")), ("active_devices",))
    got = sorted((r.dt.day, r.day_count, r.share) for r in wh.read("store/active_devices").collect())
    assert got == [(28, -1, 0.5), (29, 5, None), (30, 6, None)]


def test_upsert_statements_by_database():
    mysql = upsert_statement("jdbc:mysql://db/reports", "r", "r_staging", ["dt", "n"], "dt")
    assert mysql == ("INSERT INTO r (`dt`, `n`) SELECT `dt`, `n` FROM r_staging ON DUPLICATE KEY UPDATE `n` = VALUES(`n`)")
    assert upsert_statement("jdbc:derby:memory:x", "r", "s", ["dt", "n"], "dt").startswith("MERGE INTO r t USING s s ON")


def test_baskets_ignore_repeated_lines(spark):
    lines = spark.createDataFrame([(1, 5), (1, 6), (1, 5), (2, 5), (3, 6), (3, 5), (4, 9)], "order_id bigint, sku_id bigint")
    assert [tuple(r) for r in baskets.bought_together(lines).collect()] == [(5, 6, 2, 3, 2, 2 * 4 / 6)]
    assert baskets.bought_together(lines.limit(0)).isEmpty()


def test_visits_split_after_more_than_the_silence(spark):
    start, gap = 1_751_270_400_123, sessions.SILENCE
    times = [start, start + gap, start + 2 * gap + 1, start + 2 * gap + 2]
    rows = [(f"d{i}", "m", str(t), 1, 0, 0) for i, t in enumerate(times)]
    rows += [rows[0], ("e", "m", str(start + 5), 0, 1, 3), ("f", "m", "12", 1, 0, 0), ("g", "", str(start), 1, 0, 0), ("h", None, None, 1, 0, 0)]
    records = spark.createDataFrame(rows, "digest string, mid_id string, app_time string, launches int, envelopes int, events int")
    got = sorted(tuple(r) for r in sessions.app_sessions(records).collect())
    assert got == [("m", times[0], times[1], 2, 1, 3), ("m", times[2], times[3], 2, 0, 0)]
