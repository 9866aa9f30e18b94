from pyspark.sql import functions as F

from wharf.functions.geohash import geohash
from wharf.operators import geo

# Made-up points: each lies inside its own geohash-6 cell.
POINTS = {"A": (31.2304, 121.4737), "B": (39.9042, 116.4074), "C": (22.5431, 114.0579),
          "D": (30.5728, 104.0668), "E": (34.3416, 108.9398)}


def cells(spark):
    df = spark.createDataFrame([(k, la, ln) for k, (la, ln) in POINTS.items()], "k string, lat double, lng double")
    return {r.k: r.g for r in df.select("k", geohash(F.col("lat"), F.col("lng"), 6).alias("g")).collect()}


def test_fallback_table(spark):
    g = cells(spark)
    biz = spark.createDataFrame(
        [(g["A"], "P1", "C1", "D1", "B1"), (g["B"], "", "C2", "D2", "B2"), (g["C"], "", "C3", "D3", "B3"),
         (g["A"], "P0", "C0", "D0", "B0")],
        "geo string, province string, city string, district string, biz string",
    )
    area = spark.createDataFrame(
        [(g["A"][:5], "AP", "AC", "AD"), (g["B"][:5], "BP", "BC", "BD"), (g["D"][:5], "DP", "DC", "DD"),
         (g["D"][:5], "DP", "DC", "DA")],
        "geo string, province string, city string, district string",
    )
    events = spark.createDataFrame(
        [(k, la, ln) for k, (la, ln) in POINTS.items()] + [("A", *POINTS["A"])],
        "k string, latitude double, longtitude double",
    )
    out = geo.enrich(events, geo.biz_dictionary(biz), geo.area_lookup_table(area), keep_placement=True)
    got = sorted((r.k, r.province, r.city, r.district, r.biz, r.placement) for r in out.collect())
    assert got == sorted([
        ("A", "P1", "C1", "D1", "B1", "biz"),
        ("A", "P1", "C1", "D1", "B1", "biz"),
        ("B", "BP", "BC", "BD", "B2", "biz_area"),
        ("C", "", "", "", "B3", "biz_only"),
        ("D", "DP", "DC", "DD", "", "area"),
        ("E", "", "", "", "", "none"),
    ])


def test_blank_province_is_present_but_unresolved(spark):
    g = cells(spark)
    biz = spark.createDataFrame([(g["A"], " ", "c", "d", "b")], "geo string, province string, city string, district string, biz string")
    area = spark.createDataFrame([(g["A"][:5], "AP", "AC", "AD")], "geo string, province string, city string, district string")
    events = spark.createDataFrame([(POINTS["A"][0], POINTS["A"][1])], "latitude double, longtitude double")
    out = geo.enrich(events, geo.biz_dictionary(biz), geo.area_lookup_table(area))
    r = out.collect()[0]
    assert (r.province, r.biz) == (" ", "b")
    assert geo.unresolved_points(out.withColumnRenamed("x", "x")).count() == 1


def test_area_dictionary_drops_invalid_points(spark):
    pts = spark.createDataFrame(
        [(121.0, 31.0, "p", None, "d"), (None, 31.0, "p", "c", "d"), (121.0, 95.0, "p", "c", "d"), (121.0, 31.0, "p", None, "d")],
        "lng double, lat double, province string, city string, district string",
    )
    rows = geo.area_dictionary(pts).collect()
    assert len(rows) == 2 and all(r.city == "" and len(r.geo) == 5 for r in rows)


def test_lookup_keeps_row_count(spark, medium):
    from wharf.plans import warehouse

    n = warehouse._accepted(spark, medium).count()
    assert warehouse.geo_enrich(spark, medium).count() == n
    assert warehouse.geo_biz_lookup(spark, medium).count() == n
    assert warehouse.geo_area_lookup(spark, medium).count() == n
