import random

from pyspark.sql import functions as F

from wharf.functions.dates import local_date, local_hour
from wharf.functions.geohash import GEOHASH_ALPHABET, geohash
from wharf.functions.numbers import decimal_or_null
from wharf.functions.strings import has_visible_char, identity_text, is_blank


def bisect_geohash(lat: float, lng: float, precision: int) -> str:
    """Reference geohash by interval bisection, longitude first."""
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            if lng >= mid:
                bits.append(1)
                lng_lo = mid
            else:
                bits.append(0)
                lng_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_examples(spark):
    pts = [(57.64911, 10.40744, "u4pruy"), (31.2304, 121.4737, "wtw3sj"), (42.6, -5.6, "ezs42e"),
           (0.0, 0.0, "s00000"), (90.0, 180.0, "zzzzzz"), (-90.0, -180.0, "000000")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lng double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"), 6)).collect()]
    assert got == [g for _, _, g in pts]


def test_geohash_matches_bisection_and_prefix(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    rows = df.select("lat", "lng", geohash(F.col("lat"), F.col("lng"), 5).alias("g5"),
                     geohash(F.col("lat"), F.col("lng"), 6).alias("g6")).collect()
    for r in rows:
        assert r.g6 == bisect_geohash(r.lat, r.lng, 6)
        assert r.g5 == r.g6[:5]


def test_identity_rules(spark):
    # made-up identifier tuples for the identity rule
    cases = [
        ((None, None, None, None, None, None), False),
        (("", "null", "\t", "　", None, ""), False),
        ((None, None, None, None, "s1", None), True),
        (("NULL", None, None, None, None, None), True),
        ((" ", None, None, None, None, None), True),
        (("nnullull", None, None, None, None, None), True),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "a string, b string, c string, d string, e string, f string")
    expr = has_visible_char(identity_text([F.col(c) for c in "abcdef"]))
    assert [r[0] for r in df.select(expr).collect()] == [k for _, k in cases]


def test_blank(spark):
    df = spark.createDataFrame([("",), (" \t　",), (" ",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(is_blank(F.col("s"))).collect()] == [True, True, False, False, True]


def test_local_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([(1560527999999,), (1560528000000,)], "ms long")
    rows = df.select(local_date(F.col("ms"), "Asia/Shanghai"), local_date(F.col("ms"), "UTC"),
                     local_hour(F.col("ms"), "Asia/Shanghai")).collect()
    assert [r[0] for r in rows] == ["2019-06-14", "2019-06-15"]
    assert [r[1] for r in rows] == ["2019-06-14", "2019-06-14"]
    assert [r[2] for r in rows] == ["2019-06-14 23:00", "2019-06-15 00:00"]


def test_decimal_text(spark):
    df = spark.createDataFrame([("1",), ("123.a5",), ("-2.5e3",), ("",), (None,), ("abc",), ("NaN",)], "s string")
    assert [r[0] for r in df.select(decimal_or_null(F.col("s"))).collect()] == [1.0, None, -2500.0, None, None, None, None]
