import math


from wharf.operators import identity, nearest
from wharf.plans import areas, warehouse


def test_components_match_union_find(spark, medium):
    ods = warehouse._ods(spark, medium)
    sets = [r.ids for r in identity.identifiers(ods).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in sets:
        for x in ids:
            find(x)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expect = {x: min(g) for g in groups.values() for x in g}
    got = {f"{r.id_type}:{r.id_value}": r.component for r in identity.identity_components(ods).collect()}
    assert got == expect


def haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lng2) - math.radians(lng1)) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_matches_brute_force(spark, medium):
    got = areas.unresolved_gps_nearest_area(spark, medium).collect()
    pts = spark.read.parquet(f"{medium}/area_points.parquet").filter("lng is not null and lat is not null and lat between -90 and 90 and lng between -180 and 180").collect()
    assert got
    for r in got:
        best = None
        for p in pts:
            d = haversine(r.lat, r.lng, p.lat, p.lng)
            key = (d, p.province or "", p.city or "", p.district or "")
            if d <= 50 and (best is None or key < best):
                best = key
        if best is None:
            assert r.distance_km is None
        else:
            assert math.isclose(r.distance_km, best[0], rel_tol=1e-9)
            assert (r.province, r.city, r.district) == best[1:]


def test_nearest_wraps_the_date_line(spark):
    pts = spark.createDataFrame([(179.9, 10.0)], "lng double, lat double")
    cand = spark.createDataFrame([(-179.9, 10.0, "p", "c", "d")], "lng double, lat double, province string, city string, district string")
    r = nearest.nearest_within(pts, cand, 50.0).collect()[0]
    assert r.province == "p" and r.distance_km < 25
