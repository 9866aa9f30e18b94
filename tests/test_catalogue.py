"""The catalogue of payload fields on made-up lines and on stored ones."""

import json
from collections import defaultdict
from wharf.plans import warehouse


def test_fields_of_stored_lines(spark, small):
    def walk(value, path):
        for key, inner in value.items() if isinstance(value, dict) else [("[]", v) for v in value]:
            where = path + key if key == "[]" and isinstance(value, list) else f"{path}.{key}".lstrip(".")
            kind = "null" if inner is None else {"dict": "object", "list": "array", "str": "string", "bool": "boolean"}.get(type(inner).__name__, "number")
            yield where, kind
            if isinstance(inner, dict | list):
                yield from walk(inner, where)

    expected = defaultdict(list)
    for r in spark.read.parquet(f"{small}/event_log_lines.parquet").collect():
        try:
            payload = json.loads(r.value.split(" --> ", 1)[1])
        except (IndexError, ValueError):
            continue
        if isinstance(payload, dict):
            kind = payload.get("logType")
            for field in set(walk(payload, "")):
                expected[(kind if isinstance(kind, str) else None, *field)].append(r.log_day)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse.payload_field_catalogue(spark, small).collect()}
    assert found == {k: (len(d), min(d), max(d)) for k, d in expected.items()}
