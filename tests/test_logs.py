"""Log validation, routing and parsing on hand-built lines.

All lines, device ids and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from martflow.operators import events, logs

D = dt.date(2025, 6, 10)
TS = "1749513600000"


def launch(**fields) -> str:
    body = {"en": "start", "mid": "m1", "uid": "7", "t": "1749513600001", "action": "1"}
    body.update(fields)
    return json.dumps(body, ensure_ascii=False)


def envelope(et, cm=None, prefix=TS) -> str:
    body = {"cm": cm if cm is not None else {"mid": "m2", "uid": "8"}, "ap": "app"}
    if et is not None:
        body["et"] = et
    return f"{prefix}|" + json.dumps(body, ensure_ascii=False)


def frame(spark, lines):
    return spark.createDataFrame([(x, D) for x in lines], "line string, dt date")


CASES = {
    # line: (kept, topic)
    launch(): (True, "topic_start"),
    "  " + launch() + "\t": (True, "topic_start"),
    envelope([]): (True, "topic_event"),
    envelope([]) + "|||": (True, "topic_event"),
    envelope([]) + "\t2025-06-10": (False, "topic_event"),
    envelope([{"en": "error", "kv": {"errorDetail": "at Thread.start(Thread.java:1)"}}]): (True, "topic_event"),
    "174951360000|{}": (False, "topic_event"),
    "17495136000001|{}": (False, "topic_event"),
    "17495x3600000|{\"start\":1}": (False, "topic_start"),
    '{"en":"start","mid":"m1"': (False, "topic_start"),
    "{bad json but start}": (True, "topic_start"),
    "": (False, "topic_event"),
    "   ": (False, "topic_event"),
    "junk": (False, "topic_event"),
    TS + "|{bad}": (True, "topic_event"),
    TS + "|  {}  ": (True, "topic_event"),
}


def test_clean_and_route_cases(spark):
    lines = list(CASES) + [None]
    df = frame(spark, lines)
    kept = [r.line for r in logs.clean_log_lines(df).collect()]
    routed = {r.line: r.topic for r in logs.route_log_lines(df).collect()}
    for line, (keep, topic) in CASES.items():
        assert (line in kept) == keep, line
        assert routed[line] == topic, line
    assert routed[None] == "topic_event"
    assert None not in kept


def test_repeated_lines_stay_repeated(spark):
    df = frame(spark, [launch(), launch(), envelope([])])
    assert logs.clean_log_lines(df).count() == 3


def test_parse_launches_fields(spark):
    line = launch(uid=None, detail="", loading_time=1234, extend1={"a": [1, 2]})
    line = line.replace('"uid": null, ', "")
    bad = "{not json start}"
    rows = logs.parse_launches(frame(spark, [line, bad])).collect()
    good = next(r for r in rows if r.mid_id is not None)
    assert good.user_id is None
    assert good.detail == ""
    assert good.loading_time == "1234"
    assert json.loads(good.extend1) == {"a": [1, 2]}
    nulls = next(r for r in rows if r.mid_id is None)
    assert all(v is None for k, v in nulls.asDict().items() if k != "dt")


def test_parse_envelopes_missing_fields(spark):
    lines = [envelope([{"en": "x", "kv": {}}, 5]),
             envelope(None, cm={"mid": "m3", "vc": 12}),
             TS + '|{"ap":"app","et":"notalist"}',
             TS + "|{bad}"]
    rows = {r.mid_id + "/" + str(r.et_count): r for r in
            logs.parse_envelopes(frame(spark, lines)).collect()}
    assert set(rows) == {"m2/2", "m3/0", "/0"}
    r = rows["m2/2"]
    assert r.user_id == "8" and r.version_code == "" and r.server_time == TS
    assert rows["m3/0"].version_code == "12"
    blanks = [x for x in logs.parse_envelopes(frame(spark, lines)).collect() if x.mid_id == ""]
    assert len(blanks) == 2 and all(x.et_count == 0 for x in blanks)


def test_explode_skips_bad_elements_keeps_siblings(spark):
    et = [{"ett": "1", "en": "display", "kv": {"goodsid": "9", "action": "2"}},
          7, "text", None, {"en": "ad"},
          '{"en":"display","kv":{}}',
          {"en": "notification", "kv": {"type": "4", "action": "1"}},
          {"en": "comment", "kv": {"comment_id": 12, "content": "多 line\nand\ttab  "}}]
    df = frame(spark, [envelope(et), envelope([]), envelope(None), TS + "|{bad}"])
    base = logs.explode_events(df)
    rows = base.collect()
    assert sorted(r.event_name for r in rows) == ["comment", "display", "notification"]
    disp = next(r for r in rows if r.event_name == "display")
    assert json.loads(disp.event_json) == {"goodsid": "9", "action": "2"}
    note = events.event_table(base, "notification").collect()
    assert note[0].noti_type == "4"
    com = events.event_table(base, "comment").collect()[0]
    assert com.comment_id == "12" and com.content == "多 line\nand\ttab  "
    assert com.mid_id == "m2" and com.server_time == TS


@pytest.mark.parametrize("name", sorted(events.EVENT_TABLES))
def test_typed_tables_have_common_then_payload_columns(spark, name):
    out = events.event_table(logs.explode_events(frame(spark, [envelope([])])), name)
    assert out.columns[:17][0] == "mid_id"
    assert out.columns[-2:] == ["server_time", "dt"]


def test_literal_rules_reproduce_original_drops(spark):
    restart = envelope([{"en": "error", "kv": {"errorDetail": "restart loop"}}])
    piped = envelope([{"en": "display", "kv": {"place": "a|b"}}])
    df = frame(spark, [restart, piped, envelope([]) + "||"])
    assert logs.clean_log_lines(df).count() == 3
    kept = [r.line for r in logs.clean_log_lines(df, literal=True).collect()]
    assert kept == [envelope([]) + "||"]
    topics = {r.line: r.topic for r in logs.route_log_lines(df, literal=True).collect()}
    assert topics[restart] == "topic_start" and topics[piped] == "topic_event"


def test_only_one_valid_json_object_fills_a_launch(spark):
    lines = ['{"en":"start","mid":"a"}', '{"en":"start","mid":"a"} trailing}', "{'en':'start','mid':'a'}"]
    rows = logs.parse_launches(spark.createDataFrame([(x, dt.date(2025, 6, 1)) for x in lines], "line string, dt date"))
    assert [r.mid_id for r in rows.collect()] == ["a", None, None]


def test_payloads_keep_their_json_text_and_broken_envelopes_give_no_events(spark):
    body = '{"cm":{"mid":"a"},"et":[{"en":"x","kv":"text"},{"en":"x","kv":null},{"en":"x","kv":{"b":1}}]}'
    lines = [f"1748736000000|{body}", f"1748736000000|{body} trailing}}"]
    rows = logs.explode_events(spark.createDataFrame([(x, dt.date(2025, 6, 1)) for x in lines], "line string, dt date"))
    assert [r.event_json for r in rows.collect()] == ['"text"', "null", '{"b":1}']


def test_repeated_keys_keep_fields_and_events(spark):
    body = '{"cm": {"mid": "m1", "mid": "m2", "uid": "8"}, "ap": "app", "et": [{"ett": "1", "en": "display", "kv": {"a": "1", "a": "2"}}]}'
    lines = spark.createDataFrame([(f"{TS}|{body}", D)], "line string, dt date")
    row = logs.parse_envelopes(lines).first()
    assert (row.mid_id, row.user_id, row.et_count) == ("m2", "8", 1)
    assert [(e.event_name, e.mid_id) for e in logs.explode_events(lines).collect()] == [("display", "m2")]


def test_quality_counts_agree_with_the_parsers_on_trailing_text(spark):
    good = envelope([{"en": "display", "kv": {}}])
    rows = [launch(), launch() + " {}", "{start}", good, good + " {}"]
    lines = spark.createDataFrame([(line, D) for line in rows], "line string, dt date")
    quality = logs.log_quality(lines).first()
    blank = logs.parse_launches(lines).where("mid_id IS NULL").count()
    assert (quality.bad_launch_json, quality.events) == (blank, logs.explode_events(lines).count()) == (2, 1)


def test_padding_does_not_change_what_a_line_is(spark):
    bare = [launch(), launch(), envelope([])]
    padded = ["\x00 " + launch() + "\t\n", envelope([]) + "|", TS + "| " + json.dumps({"cm": {}}) + " \x1f||"]
    neither = [None, "", "{", "}", TS + "|", TS + "|{", TS + "|}", launch() + "|", "x" + launch()]
    kept = logs.clean_log_lines(frame(spark, bare + padded + neither))
    assert sorted(r.line for r in kept.collect()) == sorted(bare + padded)
    launches = logs.parse_launches(frame(spark, [launch(), launch(), "\x00 " + launch() + "\t\n", None, ""]))
    assert launches.count() == 3 and launches.distinct().count() == 1
