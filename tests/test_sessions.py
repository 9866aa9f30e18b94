"""Sessions derived from streamed event counts."""

import pytest

from wharf.plans.reports import session_summary


def test_duration_of_extreme_times(spark):
    rows = [("s", "pg_view", -(1 << 63), "c"), ("s", "x", (1 << 63) - 1, "c"), ("t", "x", 5, None)]
    ods = spark.createDataFrame(rows, "sessionId string, eventType string, commit_time long, cookieid string")
    assert {r.sessionId: r.duration_ms for r in session_summary(ods).collect()} == {"s": None, "t": 0}
