"""Delimited staging round trips, raw log landing, streaming restarts and export upserts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators import logs
from martflow.plans import stateful
from martflow.plans.inputs import Inputs
from martflow.schemas import SHOP_TABLES
from martflow.sources.delimited import read_delimited, write_delimited
from martflow.sources.export import upsert_by_key, upsert_statement
from martflow.sources.extract import extract_new
from martflow.sources.warehouse import Warehouse
from martflow.streaming import ingest
from oracle import rows_of


def test_delimited_round_trip_keeps_odd_values(spark):
    schema = SHOP_TABLES["user_info"]
    ts = dt.datetime(2025, 6, 1, 23, 59, 58)
    # Made-up user rows with awkward text.
    rows = [(1, "", None, None, None, "1", ts, None, dt.date(2025, 6, 1)),
            (2, "  Ana Lu  ", dt.date(1900, 1, 1), "F", '"quoted', "5", ts, ts, dt.date(2025, 6, 1)),
            (3, "ÉMILE ßß 多", dt.date(1999, 12, 31), "M", "a@b.example", "2", ts, None,
             dt.date(2025, 6, 1)),
            (4, r"back\slash", None, "", "x", "3", ts, None, dt.date(2025, 6, 1))]
    df = spark.createDataFrame(rows, schema).drop("dt")
    path = tempfile.mkdtemp(prefix="tsv-") + "/users"
    write_delimited(df, path)
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema)
    assert rows_of([r.asDict() for r in back.collect()], df.columns) == \
        rows_of([r.asDict() for r in df.collect()], df.columns)
    lines = spark.createDataFrame([(Decimal("1.50"), 3)], "amount decimal(16,2), n bigint")
    p2 = tempfile.mkdtemp(prefix="tsv-") + "/money"
    write_delimited(lines, p2, compression=None)
    assert spark.read.text(p2).first().value == "1.50\t3"


def test_delimited_roundtrip_query(spark, sf01):
    out = stateful.delimited_roundtrip(spark, sf01)
    src = Inputs(spark, sf01)
    want = src.table("user_info").where(F.col("dt") == F.lit(src.bounds[1])).drop("dt")
    assert rows_of([r.asDict() for r in out.collect()], want.columns) == \
        rows_of([r.asDict() for r in want.collect()], want.columns)


def test_load_raw_logs_rerun(spark, sf001):
    src = Inputs(spark, sf001)
    d = src.bounds[1]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    a = stateful.land_raw_logs(wh, src.lines(d, d), d).collect()
    b = stateful.land_raw_logs(wh, src.lines(d, d), d).collect()
    want = logs.clean_and_route(src.lines(d, d)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == sorted(map(tuple, want))


def test_ingest_stream_equals_batch_across_restarts(spark, sf001):
    got = ingest.ingest_log_stream(spark, sf001, restarts=2)
    want = logs.clean_and_route(Inputs(spark, sf001).table("app_log"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_log_tables_equal_batch(spark, sf001):
    got = ingest.stream_log_tables(spark, sf001, restarts=1)
    src = Inputs(spark, sf001)
    lines = src.table("app_log")
    launches = logs.parse_launches(lines).select(
        F.lit("launch").alias("kind"), "mid_id", "user_id", "app_time",
        F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("string").alias("server_time"), "dt")
    events = logs.explode_events(lines).select(
        F.lit("event").alias("kind"), "mid_id", "user_id", "app_time", "event_name",
        "server_time", "dt")
    want = launches.unionByName(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_replaces_matching_days_only(spark):
    target = tempfile.mkdtemp(prefix="store-") + "/report"
    d1, d2, d3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    old = spark.createDataFrame([(d1, 1), (d2, 2)], "dt date, v bigint")
    new = spark.createDataFrame([(d2, 20), (d3, 30)], "dt date, v bigint")
    upsert_by_key(old, target)
    upsert_by_key(new, target)
    upsert_by_key(new, target)
    got = sorted((r.dt, r.v) for r in spark.read.parquet(target).collect())
    assert got == [(d1, 1), (d2, 20), (d3, 30)]


def test_upsert_statements_of_databases_with_and_without_merge():
    merge = upsert_statement("jdbc:postgresql://host/shop", "report", "report_staging", ["dt", "v"], "dt")
    assert merge == ('MERGE INTO report t USING report_staging s ON t."dt" = s."dt" WHEN MATCHED THEN UPDATE SET "v" = s."v" '
                     'WHEN NOT MATCHED THEN INSERT ("dt", "v") VALUES (s."dt", s."v")')
    mysql = upsert_statement("jdbc:mysql://host/shop", "report", "report_staging", ["dt", "v"], "dt")
    assert mysql == "INSERT INTO report (`dt`, `v`) SELECT `dt`, `v` FROM report_staging ON DUPLICATE KEY UPDATE `v` = VALUES(`v`)"


def test_new_rows_are_those_from_midnight_to_midnight(spark):
    times = [dt.datetime(2025, 6, 1, 23, 59, 59), dt.datetime(2025, 6, 2, 0, 0, 0),
             dt.datetime(2025, 6, 2, 23, 0, 0), dt.datetime(2025, 6, 3, 0, 0, 0)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id bigint, payment_time timestamp_ntz")
    assert sorted(r.id for r in extract_new(rows, "payment_time", dt.date(2025, 6, 2)).collect()) == [1, 2]


def test_ingest_resumes_with_new_files_after_a_stop(spark, sf001):
    from martflow.functions.dates import shift
    src = Inputs(spark, sf001)
    first, last = src.bounds
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="landed-")

    def land(lo, hi):
        day = lo
        while day <= hi:
            src.table("app_log").where(F.col("dt") == F.lit(day)).coalesce(1) \
                .write.parquet(f"{landing}/{day.isoformat()}")
            day = shift(day, 1)

    def run():
        lines = ingest.read_lines(spark, f"{landing}/*", files_per_trigger=2)
        q = ingest.start_ingest(lines, f"{out}/t", f"{out}/c")
        q.awaitTermination()

    land(first, shift(first, 9))
    run()
    land(shift(first, 10), last)
    run()
    got = spark.read.parquet(f"{out}/t").select("line", "topic", F.col("dt").cast("date"))
    want = logs.clean_and_route(src.table("app_log"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_from_text_files_takes_the_day_from_the_folder(spark, sf001):
    src = Inputs(spark, sf001)
    landing = tempfile.mkdtemp(prefix="text-landing-") + "/logs"
    out = tempfile.mkdtemp(prefix="text-landed-")
    # Lines holding a raw newline cannot travel as one text line; they stay out of this test.
    logs_ = src.table("app_log").where(~F.col("line").contains("\n"))
    logs_.select(F.col("line").alias("value"), "dt").write.partitionBy("dt").text(landing)
    lines = ingest.read_text_lines(spark, f"{landing}/*/")
    ingest.start_ingest(lines, f"{out}/t", f"{out}/c").awaitTermination()
    got = spark.read.parquet(f"{out}/t").select("line", "topic", F.col("dt").cast("date"))
    want = logs.clean_and_route(logs_)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
