"""Queries with reference SQL equal it, on the regular and on the odd tables.

Single-day and range queries are checked on both folders; the stateful jobs
(which build a warehouse first) on the smallest folder only, to keep the
suite's run time reasonable.
"""

from __future__ import annotations

import pytest

from martflow.plans import analyses, catalog, queries, ranges, reconcile, stateful
from martflow.plans.reference_sql import REFERENCE_SQL
from oracle import compare, duck

QUICK = sorted(n for n in REFERENCE_SQL if any(hasattr(m, n) for m in (queries, ranges, catalog, reconcile, analyses)))
STATEFUL = ["shop_extract_day", "log_detail_day", "topic_bootstrap", "daily_run"]


def resolve(name: str):
    for module in (queries, ranges, catalog, reconcile, analyses, stateful):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def cons(sf001, sf01, odd):
    return {"sf0.001": (sf001, duck(sf001)), "sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUICK)
def test_query_matches_reference(spark, cons, folder, name):
    root, con = cons[folder]
    ok, msg = compare(resolve(name)(spark, root), con, REFERENCE_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", STATEFUL)
def test_stateful_job_matches_reference(spark, cons, name):
    root, con = cons["sf0.001"]
    ok, msg = compare(resolve(name)(spark, root), con, REFERENCE_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["payment_summary", "extract_new_rows", "user_daily",
                                  "merge_orders"])
def test_results_do_not_depend_on_the_session_zone(spark, cons, name):
    root, con = cons["sf0.01"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ok, msg = compare(resolve(name)(spark, root), con, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, msg


@pytest.mark.parametrize("name", ["parse_envelopes", "log_quality_daily", "user_daily",
                                  "member_summary", "top_refund_rate"])
def test_results_do_not_depend_on_ansi_mode(spark, cons, name):
    root, con = cons["odd"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        ok, msg = compare(resolve(name)(spark, root), con, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert ok, msg
