"""Declared schemas: the raw JSON payload, the ODS event table and the DWD traffic table.

The payload is always parsed with ``PAYLOAD_SCHEMA``, never inferred.  Numeric
leaves are declared as strings so quoted numbers survive the parse; they are
converted afterwards.  Column spellings such as ``longtitude`` and
``manufacture`` are part of the log format and kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PHONE_FIELDS = ["imei", "osName", "osVer", "resolution", "androidId", "manufacture", "deviceId"]
APP_FIELDS = ["appid", "appVer", "release_ch", "promotion_ch"]
LOC_FIELDS = ["areacode", "longtitude", "latitude", "carrier", "netType"]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "u",
            T.StructType(
                [
                    T.StructField("cookieid", S),
                    T.StructField("account", S),
                    T.StructField("sessionId", S),
                    T.StructField("phone", T.StructType([T.StructField(f, S) for f in PHONE_FIELDS])),
                    T.StructField("app", T.StructType([T.StructField(f, S) for f in APP_FIELDS])),
                    T.StructField("loc", T.StructType([T.StructField(f, S) for f in LOC_FIELDS])),
                ]
            ),
        ),
        T.StructField("logType", S),
        T.StructField("commit_time", S),
        T.StructField("event", T.MapType(S, S)),
    ]
)

# The 22 parsed event columns, in ODS order.
EVENT_COLUMNS = [
    "cookieid",
    "account",
    *PHONE_FIELDS,
    *APP_FIELDS,
    "areacode",
    "longtitude",
    "latitude",
    "carrier",
    "netType",
    "sessionId",
    "eventType",
    "commit_time",
    "event",
]
PLACE_COLUMNS = ["province", "city", "district", "biz"]
ODS_COLUMNS = EVENT_COLUMNS + PLACE_COLUMNS + ["dt"]

_DOUBLE_COLUMNS = {"longtitude", "latitude"}


def _event_field(name: str) -> T.StructField:
    if name in _DOUBLE_COLUMNS:
        return T.StructField(name, T.DoubleType())
    if name == "commit_time":
        return T.StructField(name, T.LongType())
    if name == "event":
        return T.StructField(name, T.MapType(S, S))
    return T.StructField(name, S)


ODS_SCHEMA = T.StructType(
    [_event_field(c) for c in EVENT_COLUMNS] + [T.StructField(c, S) for c in PLACE_COLUMNS + ["dt"]]
)

DWD_COLUMNS = [c for c in EVENT_COLUMNS if c != "event"] + PLACE_COLUMNS + ["urlct", "dateStr", "dt"]
DWD_SCHEMA = T.StructType(
    [_event_field(c) for c in EVENT_COLUMNS if c != "event"]
    + [T.StructField(c, S) for c in PLACE_COLUMNS + ["urlct", "dateStr", "dt"]]
)

REJECT_COLUMNS = ["log_day", "source_file", "value", "reject_reason"]
REJECT_SCHEMA = T.StructType([T.StructField(c, S) for c in REJECT_COLUMNS])
