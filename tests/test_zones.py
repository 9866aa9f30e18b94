"""Zones of busy cells against brute force."""

import random
from collections import defaultdict

import pytest

from tests.test_commerce import usable
from wharf.operators.zones import new_zones
from wharf.plans import ingest

LETTERS = "0123456789bcdefghjkmnpqrstuvwxyz"


def cell(lat, lng):
    x, y = (min(int((v + o) / s * 32768), 32767) for v, o, s in ((lng, 180, 360), (lat, 90, 180)))
    bits = "".join(a + b for a, b in zip(f"{x:015b}", f"{y:015b}"))
    return x, y, "".join(LETTERS[int(bits[i : i + 5], 2)] for i in range(0, 30, 5))


@pytest.mark.parametrize("scale", ["drawn", "sf0.01", "odd"])
def test_zones(spark, data_root, scale):
    dims = ingest.load_dimensions(spark, f"{data_root}/{'sf0.001' if scale == 'drawn' else scale}")
    if scale == "drawn":  # made-up visitors on both sides of the 180th meridian, at a pole and at no position
        draw = random.Random(6)
        spots = [(10 + draw.randrange(8) * 0.0055, side * (180 - draw.randrange(4) * 0.011)) for side in (-1, 1) for _ in range(60)] + [(90.0, 180.0), (90.0, -180.0), (0.0, 0.0)]
        rows = [(draw.choice([f"v{i}" for i in range(40)] + [None, "null"]), lng, lat) for lat, lng in draw.choices(spots, k=1500)]
        events = spark.createDataFrame(rows, "cookieid string, longtitude double, latitude double")
    else:
        events = ingest.placed_events(ingest.read_lines(spark, f"{data_root}/{scale}"), dims).select("cookieid", "longtitude", "latitude")
    known = {r.geo for r in dims.biz.collect()}
    areas = {r.geo: (r.province, r.city, r.district) for r in dims.area.collect()}
    seen = defaultdict(list)
    for r in events.collect():
        at = cell(r.latitude, r.longtitude)
        if usable(r.cookieid) and (r.longtitude, r.latitude) != (0, 0) and at[2] not in known:
            seen[at].append(r.cookieid)
    left, expected = {c for c, v in seen.items() if len(set(v)) >= 5}, {}
    while left:
        zone, reached = [], [left.pop()]
        while reached:
            zone.append(reached.pop())
            near = {c for c in left if (c[0] - zone[-1][0] + 1) % 32768 <= 2 and abs(c[1] - zone[-1][1]) <= 1}
            left -= near
            reached += near
        geo = min(zone, key=lambda c: (-len(set(seen[c])), c[2]))[2]
        visits = [v for c in zone for v in seen[c]]
        expected[geo] = (*areas.get(geo[:5], ("", "", "")), len(zone), len(set(visits)), len(visits))
    found = {r.geo: tuple(r)[1:] for r in new_zones(events, dims.biz, dims.area).collect()}
    assert found == expected
    assert scale != "drawn" or max(n for *_, n, _, _ in found.values()) > 8
