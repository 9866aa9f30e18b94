"""Nearest known area point for coordinates, within a distance limit.

A bounded spatial join without a cross join: both sides are keyed by cells of
a latitude/longitude grid whose cells are at least as tall as the limit.  Each
query point expands to the cells that can hold a candidate within the limit
(its latitude band and the neighbouring ones; in longitude as many cells as
the limit spans at that latitude), so the join is an equi-join on cell keys
and only nearby candidates are ever compared.  Candidates are a fixed
dimension and are broadcast after a size check; the per-point minimum is a
grouped ``min`` over (distance, names).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.bounded import broadcast_if_small

EARTH_RADIUS_KM = 6371.0088
CELL_DEGREES = 0.5  # about 55.6 km of latitude per cell


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _lat_cell(lat: Column) -> Column:
    return F.floor((lat + 90) / CELL_DEGREES)


def _lng_cell(lng: Column) -> Column:
    return F.floor((lng + 180) / CELL_DEGREES)


def nearest_within(points: DataFrame, candidates: DataFrame, limit_km: float) -> DataFrame:
    """For each row of ``points`` (``lng, lat``): nearest candidate within ``limit_km``.

    ``candidates`` has ``lng, lat, province, city, district``.  Ties go to the
    least (province, city, district).  Points with no candidate in range keep
    NULL names and distance.
    """
    if limit_km > CELL_DEGREES * 111.0:
        raise ValueError("distance limit larger than one grid cell")
    lng_cells = int(round(360 / CELL_DEGREES))
    cand = candidates.select(
        _lat_cell(F.col("lat")).alias("_lat_cell"),
        _lng_cell(F.col("lng")).alias("_lng_cell"),
        F.col("lng").alias("c_lng"),
        F.col("lat").alias("c_lat"),
        "province",
        "city",
        "district",
    )
    # Longitude cells to scan each side: the limit's angular width at the band's
    # most poleward latitude (all cells near the poles).
    edge_lat = F.least(F.lit(89.999999), F.abs(F.col("lat")) + F.lit(CELL_DEGREES + limit_km / 111.0))
    span_deg = F.lit(math.degrees(limit_km / EARTH_RADIUS_KM)) / F.cos(F.radians(edge_lat))
    reach = F.least(F.lit(lng_cells // 2), F.ceil(span_deg / CELL_DEGREES).cast("int") + 1)
    probes = points.select(
        "lng",
        "lat",
        F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_dlat"),
        reach.alias("_reach"),
    ).select(
        "lng",
        "lat",
        (_lat_cell(F.col("lat")) + F.col("_dlat")).alias("_lat_cell"),
        F.explode(F.sequence(-F.col("_reach"), F.col("_reach"))).alias("_dlng"),
    ).select(
        "lng",
        "lat",
        "_lat_cell",
        F.pmod(_lng_cell(F.col("lng")) + F.col("_dlng"), F.lit(lng_cells)).alias("_lng_cell"),
    ).distinct()
    near = probes.join(broadcast_if_small(cand), ["_lat_cell", "_lng_cell"])
    dist = haversine_km(F.col("lat"), F.col("lng"), F.col("c_lat"), F.col("c_lng"))
    within = near.select("lng", "lat", dist.alias("d"), "province", "city", "district").filter(F.col("d") <= limit_km)
    best = within.groupBy("lng", "lat").agg(F.min(F.struct("d", "province", "city", "district")).alias("b"))
    return points.join(best, ["lng", "lat"], "left").select(
        "lng",
        "lat",
        F.col("b.province").alias("province"),
        F.col("b.city").alias("city"),
        F.col("b.district").alias("district"),
        F.col("b.d").alias("distance_km"),
    )
