"""Tables that replace whole partitions at once, and what is built on them."""

import os

import pytest
from pyspark.sql import functions as F
from wharf.plans import areas, warehouse
from wharf.functions.strings import is_blank


@pytest.fixture(scope="module")
def ods(spark, small):
    return warehouse._ods(spark, small).cache()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    nearest = {(r.lng, r.lat): (r.province, r.city, r.district) for r in areas.unresolved_gps_nearest_area(spark, folder).collect() if (r.province or "").strip()}

    def key(r):
        return repr((*[v for c, v in r.asDict().items() if c not in ("province", "city", "district", "event")], sorted((r.event or {}).items(), key=repr), r.province, r.city, r.district))

    expected, blank = [], 0
    for r in warehouse._ods(spark, folder).withColumn("open", is_blank(F.col("province"))).collect():
        names = nearest.get((r.longtitude, r.latitude)) if r.open else None
        fields = {k: v for k, v in r.asDict().items() if k != "open"}
        blank += bool(names)
        expected.append(key(type(r)(**(fields | dict(zip(("province", "city", "district"), names)) if names else fields))))
    found = areas.ods_geo_backfill(spark, folder)
    assert sorted(map(key, found.collect())) == sorted(expected)
    assert blank
