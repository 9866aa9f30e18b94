"""The stored warehouse against what all lines give at once, and erasure against brute force."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.test_io import same_rows
from wharf.plans import audience, warehouse


def test_days_loaded_one_by_one(spark, small):
    stored = audience.loaded_warehouse(spark, small, again="2026-03-05")
    detail = warehouse._dwd(spark, small).cache()
    assert same_rows(stored.events.read(), warehouse._ods(spark, small))
    assert same_rows(stored.rejects.read(), warehouse.event_log_rejects(spark, small))
    assert same_rows(stored.views.read(), detail)
    assert same_rows(stored.report.read(), warehouse.daily_traffic_by_category(spark, small))
    added = Counter((r.dt, r.dateStr) for r in detail.select("dt", "dateStr").collect())
    expected = {(dt, d): (n, sum(m for (other, e), m in added.items() if e == d and other <= dt)) for (dt, d), n in added.items()}
    assert {(r.dt, r.dateStr): (r.added, r.total) for r in stored.history().collect()} == expected
    detail.unpersist()  # or later plans of the same rows read it


def test_erasure_query_keeps_others(spark, small):
    left = audience.person_erasure(spark, small)
    assert left.where(F.col("account").endswith("7")).count() == 0
    assert 0 < left.count() < warehouse._ods(spark, small).count()
