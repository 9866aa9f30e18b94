"""Log envelope stripping, JSON payload parsing, validation and quarantine.

A raw line is ``<collector prefix> --> <json>``.  Each line is classified once,
first failing check wins:

``no_delimiter``   the line lacks `` --> ``;
``bad_json``       the text after the first delimiter is not one JSON object;
``missing_field``  u, u.phone, u.app, u.loc or event is absent or not an object,
                   or commit_time / longitude / latitude is absent, null or not
                   a number (JSON number or text holding a decimal number;
                   ``"NaN"`` counts as a coordinate, and a time must fit a bigint);
``no_identity``    every identifier is empty (see ``has_identity``);
``bad_coordinate`` latitude or longitude out of range, or NaN.

The JSON text is parsed exactly once per line: the parse sits below a
generator so the optimizer cannot copy it into every derived column.
Everything is narrow, so the whole classification pipelines inside one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.numbers import decimal_or_null, integer_or_null, is_decimal_text
from wharf.functions.strings import has_visible_char, identity_text
from wharf.schemas import APP_FIELDS, EVENT_COLUMNS, PAYLOAD_SCHEMA, PHONE_FIELDS

DELIMITER = " --> "
IDENTITY_COLUMNS = ["account", "androidId", "cookieid", "imei", "sessionId", "deviceId"]

NO_DELIMITER = "no_delimiter"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
NO_IDENTITY = "no_identity"
BAD_COORDINATE = "bad_coordinate"
REJECT_REASONS = [NO_DELIMITER, BAD_JSON, MISSING_FIELD, NO_IDENTITY, BAD_COORDINATE]


def payload_text(value: Column) -> Column:
    """Text after the first delimiter, NULL when there is none (later delimiters stay)."""
    pos = F.instr(value, DELIMITER)
    return F.when(pos > 0, F.substr(value, pos + F.lit(len(DELIMITER))))


# The parser rewrites fractions and exponents (1.10 becomes 1.1).  They are passed to it as text
# instead, behind a private-use character that marks them.  Every match starts where the last one
# ended and takes whole strings, so what looks like a number inside a string stays as it is.
_MARK = "\ue000"
# Digits are listed one by one and simple repeats are greedy: Java matches both much faster.
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_BETWEEN = r'[^"0123456789-]'
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_WRITTEN_NUMBER = (
    rf"(?s)\G((?:{_BETWEEN}+|{_STRING}{_BETWEEN}*|{_INTEGER}(?![.eE\d]))*+)"
    r"(" + _INTEGER + r"(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++))"
)
# Parsed only if nothing but the payload stands before it.
_END = "payload_end"
_ENVELOPE_SCHEMA = T.StructType([T.StructField("j", PAYLOAD_SCHEMA), T.StructField(_END, T.IntegerType())])


def _parsed(payload: Column) -> Column:
    """The payload and, if it is one complete JSON value without more text, its end marker."""
    marked = F.regexp_replace(payload, _WRITTEN_NUMBER, f'$1"{_MARK}$2"')
    return F.from_json(F.concat(F.lit('{"j":'), marked, F.lit(f',"{_END}":1}}')), _ENVELOPE_SCHEMA)


def _as_written(text: Column) -> Column:
    """A string leaf without the mark of a number."""
    return F.replace(text, F.lit(_MARK), F.lit(""))


def _nested_as_written(text: Column) -> Column:
    """An event value whose numbers, also those inside nested JSON, are bare again."""
    bare = F.regexp_replace(text, f'"?{_MARK}([-+.0-9eE]+)"?', "$1")
    return F.when(F.contains(text, F.lit(_MARK)), bare).otherwise(text)


def _number_text_ok(text: Column) -> Column:
    return is_decimal_text(text) | (text == F.lit("NaN"))


def _number(text: Column) -> Column:
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).otherwise(decimal_or_null(text))


def _last_key_wins(event: Column) -> Column:
    """Rebuild a parsed map so that, for repeated keys, the last entry wins."""
    entries = F.map_entries(event)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + F.lit(2), F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )
    last = F.transform_values(F.map_from_entries(kept), lambda k, v: _nested_as_written(v))
    # Most events repeat no key and hold no marked number: they stay as parsed.
    repeated = F.size(F.array_distinct(F.map_keys(event))) < F.size(event)
    marked = F.contains(F.array_join(F.map_values(event), ""), F.lit(_MARK))
    return F.when(repeated | marked, last).otherwise(event)


def has_identity() -> Column:
    """Row predicate: some identifier survives the ``null``-deletion rule."""
    return has_visible_char(identity_text([F.col(c) for c in IDENTITY_COLUMNS]))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line of ``lines`` (columns ``log_day, source_file, value``).

    Returns the input columns, the 22 typed event columns (NULL where the line
    could not be parsed that far) and ``reject_reason`` (NULL for accepted lines).
    """
    with_payload = lines.select(
        "log_day",
        "source_file",
        "value",
        payload_text(F.col("value")).alias("_payload"),
    )
    # One JSON parse per line: the generator keeps the parse in its own node.
    parsed = with_payload.select(
        "log_day",
        "source_file",
        "value",
        (F.col("_payload").isNotNull()).alias("_has_delim"),
        F.inline(
            F.array(_parsed(F.col("_payload")))
        ),
    )
    j = F.col("j")
    u = j["u"]
    lng_text = _as_written(u["loc"]["longtitude"])
    lat_text = _as_written(u["loc"]["latitude"])
    # A generator again: checks and filters on the numbers then read them instead of converting their texts anew.
    numbers = F.struct(
        _number(lng_text).alias("longtitude"),
        _number(lat_text).alias("latitude"),
        integer_or_null(_as_written(j["commit_time"])).alias("commit_time"),
    )
    parsed = parsed.select("*", F.inline(F.array(numbers)))
    columns = {
        "cookieid": _as_written(u["cookieid"]),
        "account": _as_written(u["account"]),
        **{f: _as_written(u["phone"][f]) for f in PHONE_FIELDS},
        **{f: _as_written(u["app"][f]) for f in APP_FIELDS},
        "areacode": _as_written(u["loc"]["areacode"]),
        "longtitude": F.col("longtitude"),
        "latitude": F.col("latitude"),
        "carrier": _as_written(u["loc"]["carrier"]),
        "netType": _as_written(u["loc"]["netType"]),
        "sessionId": _as_written(u["sessionId"]),
        "eventType": _as_written(j["logType"]),
        "commit_time": F.col("commit_time"),
        "event": _last_key_wins(j["event"]),
    }
    fields_ok = (
        u.isNotNull()
        & u["phone"].isNotNull()
        & u["app"].isNotNull()
        & u["loc"].isNotNull()
        & j["event"].isNotNull()
        & F.col("commit_time").isNotNull()
        & (F.col("longtitude").isNotNull() | _number_text_ok(lng_text))
        & (F.col("latitude").isNotNull() | _number_text_ok(lat_text))
    )
    typed = parsed.select(
        "log_day",
        "source_file",
        "value",
        "_has_delim",
        (F.col(_END).isNotNull() & j.isNotNull()).alias("_is_object"),
        F.coalesce(fields_ok, F.lit(False)).alias("_fields_ok"),
        *[expr.alias(name) for name, expr in columns.items()],
    )
    lat, lng = F.col("latitude"), F.col("longtitude")
    coords_ok = ~F.isnan(lat) & ~F.isnan(lng) & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
    reason = (
        F.when(~F.col("_has_delim"), F.lit(NO_DELIMITER))
        .when(~F.col("_is_object"), F.lit(BAD_JSON))
        .when(~F.col("_fields_ok"), F.lit(MISSING_FIELD))
        .when(~has_identity(), F.lit(NO_IDENTITY))
        .when(~F.coalesce(coords_ok, F.lit(False)), F.lit(BAD_COORDINATE))
    )
    return typed.select("log_day", "source_file", "value", *EVENT_COLUMNS, reason.alias("reject_reason"))


def parsed_events(lines: DataFrame) -> DataFrame:
    """Lines that parse into events (identity and coordinate failures included)."""
    classified = classify_lines(lines)
    parsed_ok = F.col("reject_reason").isNull() | F.col("reject_reason").isin(NO_IDENTITY, BAD_COORDINATE)
    return classified.filter(parsed_ok).select("log_day", *EVENT_COLUMNS)


def accepted_events(classified: DataFrame) -> DataFrame:
    """Accepted lines of a ``classify_lines`` result, with the event columns and log_day."""
    return classified.filter(F.col("reject_reason").isNull()).select("log_day", *EVENT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines of a ``classify_lines`` result, as they arrived, with their reason."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "log_day", "source_file", "value", "reject_reason"
    )


def identity_filter(events: DataFrame) -> DataFrame:
    """Keep parsed events that carry at least one usable identifier."""
    return events.filter(has_identity())
