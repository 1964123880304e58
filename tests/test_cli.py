"""The command line runs a query and the daily chain."""

from __future__ import annotations

import tempfile

from martflow.__main__ import main
from martflow.functions.dates import shift
from martflow.plans.inputs import Inputs
from martflow.sources.warehouse import Warehouse


def test_query_command(spark, sf001, capsys):
    assert main(["query", "active_devices", "--source", sf001, "--rows", "1"]) == 0
    assert "day_count" in capsys.readouterr().out


def test_bootstrap_then_daily_command(spark, sf001):
    first, last = Inputs(spark, sf001).bounds
    root = tempfile.mkdtemp(prefix="wh-cli-")
    common = ["--source", sf001, "--warehouse", root, "--first-day", first.isoformat()]
    assert main(["bootstrap", *common, "--day", shift(last, -1).isoformat()]) == 0
    assert main(["daily", *common, "--day", last.isoformat()]) == 0
    assert Warehouse(spark, root).is_done("daily_run", last)
