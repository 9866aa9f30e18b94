"""ODS event maps against a brute-force rebuild of each accepted line's JSON."""

import json

import regex
from pyspark.sql import functions as F

from wharf.operators import parsing
from wharf.plans import ingest


def keywords(title, stops):
    toks = regex.findall(r"[\p{L}\p{Nd}]+", title)
    return " ".join(t for t in toks if len(t) > 1 and t not in stops)


def expected_event(value, stops):
    payload = value[value.index(" --> ") + 5:]
    obj = json.loads(payload, object_pairs_hook=lambda pairs: dict(pairs))
    event = {}
    for k, v in obj["event"].items():
        if v is None or isinstance(v, str):
            event[k] = v
        else:
            event[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    title = event.get("title")
    if title is not None:
        event["title_kwds"] = keywords(title, stops)
    return event


def test_event_maps_match_brute_force(spark, medium):
    stops = set(r.word for r in spark.read.parquet(f"{medium}/stop_words.parquet").collect() if r.word is not None)
    lines = spark.read.parquet(f"{medium}/event_log_lines.parquet")
    # Which lines are accepted is checked against reference SQL elsewhere; here only their maps.
    classified = parsing.classify_lines(lines).filter(F.col("reject_reason").isNull()).select("value")
    dims = ingest.load_dimensions(spark, medium)
    ods = ingest.ods_from_accepted(parsing.accepted_events(parsing.classify_lines(lines)), dims)
    got = sorted(json.dumps(r.event, sort_keys=True, ensure_ascii=False) for r in ods.select("event").collect())
    expect = sorted(json.dumps(expected_event(r.value, stops), sort_keys=True, ensure_ascii=False) for r in classified.collect())
    assert len(got) == len(expect) > 0
    assert got == expect
