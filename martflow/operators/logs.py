"""App-log validation, routing and parsing.

Every function takes landed lines as a DataFrame ``(line string, dt date)``
holding any number of arrival days, and is stateless per row, so the same
code serves batch jobs and Structured Streaming. None of them shuffles.

Launch records are flat JSON objects mentioning ``start``. Event envelopes
are ``<13-digit server ms>|{"cm": {...}, "ap": ..., "et": [...]}``. The
envelope body is parsed once into a VARIANT, which keeps the difference
between an object element of ``et`` and a string that merely looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import is_one_value, json_fields, string_struct
from martflow.functions.text import (
    is_braced,
    is_envelope_line,
    strip_control,
    strip_trailing_pipes,
)
from martflow.schemas import COMMON_COLUMNS, COMMON_FIELDS, LAUNCH_FIELDS

TOPIC_START = "topic_start"
TOPIC_EVENT = "topic_event"


def _envelope_body(line: Column) -> Column:
    """The JSON part of an envelope: after the first pipe, without trailing pipes, trimmed."""
    return strip_control(strip_trailing_pipes(F.substring(line, 15, 1 << 30)))


def _kind(line: Column) -> Column:
    """'event', 'launch' or NULL (malformed) for one raw line.

    Most lines have nothing to trim. Those are told by their first and last character, as trimming goes over the whole text.
    """
    envelope = is_envelope_line(line)
    launch = (~envelope) & F.coalesce(line.contains("start"), F.lit(False)) \
        & (is_braced(line) | is_braced(strip_control(line)))
    bare_body = (F.substring(line, 15, 1) == "{") & line.endswith("}")
    return (F.when(envelope & (bare_body | is_braced(_envelope_body(line))), F.lit("event"))
            .when(launch, F.lit("launch")))


def _literal_kind(line: Column) -> Column:
    """The original classification: any line mentioning 'start' is checked as a launch, and
    an envelope must split on '|' into exactly two parts (trailing pipes ignored)."""
    mentions_start = F.coalesce(line.contains("start"), F.lit(False))
    body = strip_trailing_pipes(line)
    two_parts = F.size(F.split(body, r"\|")) == 2
    prefix = F.substring_index(body, "|", 1)
    rest = strip_control(F.substring_index(body, "|", -1))
    envelope = two_parts & prefix.rlike(r"^[0-9]{13}$") & is_braced(rest)
    return (F.when(mentions_start,
                   F.when(is_braced(strip_control(line)), F.lit("launch")))
            .when(envelope, F.lit("event")))


def topic_of(line: Column, literal: bool = False) -> Column:
    """Routing rule: envelopes and everything without 'start' go to the event topic.

    With ``literal`` the topic depends on the substring 'start' alone.
    """
    mentions_start = F.coalesce(line.contains("start"), F.lit(False))
    if literal:
        return F.when(mentions_start, F.lit(TOPIC_START)).otherwise(F.lit(TOPIC_EVENT))
    return (F.when(is_envelope_line(line), F.lit(TOPIC_EVENT))
            .when(mentions_start, F.lit(TOPIC_START))
            .otherwise(F.lit(TOPIC_EVENT)))


def clean_log_lines(lines: DataFrame, literal: bool = False) -> DataFrame:
    """Keep well-formed launch records and event envelopes; lines are not changed.

    JSON is not parsed here: a record only has to be brace-delimited once
    edge control characters (and, for envelopes, trailing pipes) are removed.
    With ``literal`` the original rules apply: an envelope whose text mentions
    'start' is judged as a launch, and a pipe inside the body drops the line.
    """
    kind = _literal_kind(F.col("line")) if literal else _kind(F.col("line"))
    return lines.where(kind.isNotNull()).select("line", "dt")


def route_log_lines(lines: DataFrame, literal: bool = False) -> DataFrame:
    """Tag every line with its topic; nothing is dropped."""
    return lines.select("line", topic_of(F.col("line"), literal).alias("topic"), "dt")


def clean_and_route(lines: DataFrame) -> DataFrame:
    """Kept lines with their topic, as landed by the ingestion stream."""
    kind = _kind(F.col("line"))
    return (lines.where(kind.isNotNull())
            .select("line", topic_of(F.col("line")).alias("topic"), "dt"))


def launch_lines(lines: DataFrame) -> DataFrame:
    return lines.where(_kind(F.col("line")) == "launch").select("line", "dt")


def envelope_lines(lines: DataFrame) -> DataFrame:
    return lines.where(_kind(F.col("line")) == "event").select("line", "dt")


def parse_launches(lines: DataFrame) -> DataFrame:
    """One typed row per kept launch line; missing keys are NULL.

    A line that is not a valid JSON object yields a row of NULLs.
    """
    keys = [k for k, _ in COMMON_FIELDS] + LAUNCH_FIELDS
    names = COMMON_COLUMNS + LAUNCH_FIELDS
    line = F.col("line")
    record = F.when(is_braced(line), line).otherwise(strip_control(line))
    parsed = launch_lines(lines).select(json_fields(record, keys).alias("j"), "dt")
    return parsed.select(*[F.col("j")[k].alias(n) for k, n in zip(keys, names)], "dt")


def _common_from_variant() -> list[Column]:
    """The 17 device columns of an envelope's ``cm`` object; '' when absent."""
    return [F.coalesce(F.col("cm")[key], F.lit("")).alias(name) for key, name in COMMON_FIELDS]


def _events_array(v: Column) -> Column:
    """The ``et`` array of an envelope variant, NULL when absent or not an array."""
    return F.try_variant_get(v, "$.et", "array<variant>")


def _length(arr: Column) -> Column:
    """Elements in ``arr``, 0 when it is NULL (``size`` alone gives -1 without ANSI mode)."""
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def _is_event(e: Column) -> Column:
    """An ``et`` element that is a JSON object holding both ``en`` and ``kv``."""
    return (F.try_variant_get(e, "$.en", "string").isNotNull()  # only objects have keys
            & F.try_variant_get(e, "$.kv", "variant").isNotNull())


def _allow_repeated_keys(lines: DataFrame) -> None:
    """Let the session's VARIANT parser take objects that repeat a key, as the other JSON functions do; the last value counts.

    Results are lazy and the parser has no such option per call, so the setting stays.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parsed_envelopes(lines: DataFrame) -> DataFrame:
    """Kept envelopes as (line, server_time, body, v variant of the body, cm its device fields, dt); v is NULL if unparseable.

    The body is parsed as the only element of an array, as the parser ignores what follows a value.
    """
    _allow_repeated_keys(lines)
    parsed = envelope_lines(lines).select(
        "line", F.substring("line", 1, 13).alias("server_time"),
        _envelope_body(F.col("line")).alias("body"),
        "dt",
    ).withColumn("values", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    first, second = (F.try_variant_get("values", f"$[{i}]", "variant") for i in (0, 1))
    device = F.try_variant_get("v", "$.cm", string_struct([key for key, _ in COMMON_FIELDS]).simpleString())
    return parsed.select("line", "server_time", "body", F.when(second.isNull(), first).alias("v"), "dt").withColumn("cm", device)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Device fields, server time and event count of each kept envelope."""
    env = _parsed_envelopes(lines)
    et = _events_array(F.col("v"))
    return env.select(
        *_common_from_variant(),
        "server_time",
        _length(et).cast("bigint").alias("et_count"),
        "dt",
    )


def explode_events(lines: DataFrame) -> DataFrame:
    """One row per event object (holding both ``en`` and ``kv``) of each kept envelope.

    Elements that are not objects, or lack either key, are skipped while
    their siblings survive. ``event_json`` is the JSON text of ``kv`` with its
    keys in their original order. The VARIANT parse tells objects from other
    elements; a second, string-typed parse of ``et`` supplies the raw text.
    """
    return timed_events(lines).drop("event_time")


def timed_events(lines: DataFrame) -> DataFrame:
    """The rows of ``explode_events`` with ``event_time``, the text of each event's own client time ``ett``."""
    env = _parsed_envelopes(lines).select(
        *_common_from_variant(),
        "server_time",
        _events_array(F.col("v")).alias("et"),
        F.from_json("body", "et array<string>")["et"].alias("et_text"),
        "dt",
    )
    pairs = F.arrays_zip(F.col("et").alias("e"), F.col("et_text").alias("t"))
    events = env.select(*COMMON_COLUMNS, "server_time", "dt", F.explode(pairs).alias("p"))
    events = events.where(_is_event(F.col("p.e"))).select(
        *COMMON_COLUMNS, F.from_json(F.col("p.t"), "ett string, en string, kv string").alias("ev"),
        F.try_variant_get(F.col("p.e"), "$.kv", "variant").alias("kv"), "server_time", "dt")
    # The string-typed parse drops a text's quotes and turns null into NULL.
    bare = F.schema_of_variant("kv").rlike("^(STRING|VOID)$")
    payload = F.when(bare, F.to_json("kv")).otherwise(F.col("ev.kv"))
    return events.select(*COMMON_COLUMNS, F.col("ev.en").alias("event_name"),
                         payload.alias("event_json"), "server_time", "dt", F.col("ev.ett").alias("event_time"))


def log_records(lines: DataFrame) -> DataFrame:
    """One row per kept line: ``digest`` of its text, device, client time, and what it counts as.

    ``launches`` and ``envelopes`` are 1 or 0, and ``events`` is the number of events in an envelope.
    """
    digest = F.sha2("line", 256).alias("digest")
    launches = launch_lines(lines).select(digest, json_fields(strip_control(F.col("line")), ["mid", "t"]).alias("j"))
    envelopes = _parsed_envelopes(lines).select(
        digest, F.try_variant_get(F.col("v"), "$.cm.mid", "string").alias("mid_id"), F.try_variant_get(F.col("v"), "$.cm.t", "string").alias("app_time"),
        F.lit(0).alias("launches"), F.lit(1).alias("envelopes"), _length(_events_array(F.col("v"))).alias("events"))
    return launches.select("digest", F.col("j.mid").alias("mid_id"), F.col("j.t").alias("app_time"),
                           F.lit(1).alias("launches"), F.lit(0).alias("envelopes"), F.lit(0).alias("events")).unionByName(envelopes)


def log_quality(lines: DataFrame) -> DataFrame:
    """Per arrival day: what validation and parsing did to the landed lines.

    ``lines`` landed; ``kept_launches`` and ``kept_envelopes`` passed validation;
    ``dropped_lines`` did not; ``bad_launch_json`` and ``bad_envelope_json`` are
    kept records whose JSON does not parse; ``event_elements`` counts the
    elements of every ``et`` array and ``events`` those that are event objects
    holding ``en`` and ``kv`` (the rest are skipped). One pass, partial counts
    per task, one row per day.
    """
    _allow_repeated_keys(lines)
    line = F.col("line")
    kind = _kind(line)

    def parsed_json(text: Column) -> Column:
        return F.when(is_one_value(text), F.try_parse_json(text))

    parsed = lines.select(
        "dt", kind.alias("kind"),
        F.when(kind == "launch", parsed_json(strip_control(line))).alias("launch"),
        F.when(kind == "event", parsed_json(_envelope_body(line))).alias("v"))
    et = _events_array(F.col("v"))
    counts = parsed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "launch").alias("kept_launches"),
        F.count_if(F.col("kind") == "event").alias("kept_envelopes"),
        F.count_if(F.col("kind").isNull()).alias("dropped_lines"),
        F.count_if((F.col("kind") == "launch") & F.col("launch").isNull()).alias("bad_launch_json"),
        F.count_if((F.col("kind") == "event") & F.col("v").isNull()).alias("bad_envelope_json"),
        F.coalesce(F.sum(_length(et)), F.lit(0)).alias("event_elements"),
        F.coalesce(F.sum(_length(F.filter(et, _is_event))), F.lit(0)).alias("events"))
    return counts.select("dt", *[F.col(c).cast("bigint").alias(c) for c in counts.columns
                                 if c != "dt"])
