"""Geohash dictionaries, event lookups and the fine-to-coarse place fallback.

Dictionaries are small fixed dimensions keyed by geohash cell.  They are
reduced to one row per key before joining (so lookups never multiply events)
and broadcast after a size check, so events are never shuffled: at any scale
the enrichment is a map-side hash probe, immune to hot cookies or hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.geohash import geohash, in_coordinate_range
from wharf.functions.strings import is_blank
from wharf.operators.bounded import broadcast_if_small

NAMES = ["province", "city", "district"]


def _names_or_empty(cols: list[str]) -> list:
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]


def geohash_cells(points: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Points with valid coordinates keyed by their geohash-5 and geohash-6 cells."""
    valid = points.filter(in_coordinate_range(F.col(lat), F.col(lng)))
    geo6 = geohash(F.col(lat), F.col(lng), 6)
    return valid.select(F.col(lng).alias("lng"), F.col(lat).alias("lat"), F.substr(geo6, F.lit(1), F.lit(5)).alias("geo5"), geo6.alias("geo6"))


def area_dictionary(points: DataFrame) -> DataFrame:
    """One ``geo, province, city, district`` row per valid area point (repeats kept).

    Points need non-NULL coordinates inside the valid range; NULL names become "".
    """
    valid = points.filter(in_coordinate_range(F.col("lat"), F.col("lng")))
    return valid.select(geohash(F.col("lat"), F.col("lng"), 5).alias("geo"), *_names_or_empty(NAMES))


def one_per_key(dictionary: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Reduce ``dictionary`` to one row per ``key``: the greatest ``values`` tuple wins."""
    best = F.max(F.struct(*[F.col(v) for v in values])).alias("_best")
    return dictionary.groupBy(key).agg(best).select(key, *[F.col("_best")[v].alias(v) for v in values])


def area_lookup_table(area_dict: DataFrame) -> DataFrame:
    """Area dictionary as lookups see it: one row per geohash-5 cell."""
    return one_per_key(area_dict, "geo", NAMES)


def biz_dictionary(biz: DataFrame) -> DataFrame:
    """Business districts as lookups see them: one row per exact geohash-6 key.

    NULL names become ""; the greatest (province, city, district, biz) tuple
    wins; blank provinces are kept as they are.
    """
    cols = NAMES + ["biz"]
    cleaned = biz.filter(F.col("geo").isNotNull()).select("geo", *_names_or_empty(cols))
    return one_per_key(cleaned, "geo", cols)


def area_conflicts(area_dict: DataFrame) -> DataFrame:
    """Geohash-5 cells that map to more than one distinct place, with the place lookups use."""
    tuples = area_dict.select("geo", F.struct(*NAMES).alias("t"))
    agg = tuples.groupBy("geo").agg(F.count_distinct("t").alias("variants"), F.max("t").alias("_best"))
    return agg.filter(F.col("variants") >= 2).select(
        "geo", "variants", *[F.col("_best")[c].alias(c) for c in NAMES]
    )


def with_cells(events: DataFrame) -> DataFrame:
    """Add ``geo6`` (geohash-6 of latitude/longtitude) and its 5-character prefix ``geo5``."""
    geo6 = geohash(F.col("latitude"), F.col("longtitude"), 6)
    return events.withColumn("geo6", geo6).withColumn("geo5", F.substr(F.col("geo6"), F.lit(1), F.lit(5)))


def lookup_biz(events_with_cells: DataFrame, biz_dict: DataFrame) -> DataFrame:
    """Left lookup of the business district on the exact geohash-6 cell."""
    right = biz_dict.select(
        F.col("geo").alias("_bgeo"),
        F.lit(True).alias("_bhit"),
        *[F.col(c).alias(f"biz_{c}") for c in NAMES],
        F.col("biz").alias("biz_biz"),
    )
    joined = events_with_cells.join(broadcast_if_small(right), F.col("geo6") == F.col("_bgeo"), "left")
    return joined.drop("_bgeo").withColumn("_bhit", F.coalesce(F.col("_bhit"), F.lit(False)))


def lookup_area(events_with_cells: DataFrame, area_table: DataFrame) -> DataFrame:
    """Left lookup of the area on the geohash-5 cell (``area_table`` has one row per geo)."""
    right = area_table.select(
        F.col("geo").alias("_ageo"),
        F.lit(True).alias("_ahit"),
        *[F.col(c).alias(f"area_{c}") for c in NAMES],
    )
    joined = events_with_cells.join(broadcast_if_small(right), F.col("geo5") == F.col("_ageo"), "left")
    return joined.drop("_ageo").withColumn("_ahit", F.coalesce(F.col("_ahit"), F.lit(False)))


PLACEMENTS = ["biz", "biz_area", "biz_only", "area", "none"]


def enrich(events: DataFrame, biz_dict: DataFrame, area_table: DataFrame, keep_placement: bool = False) -> DataFrame:
    """Place events in province, city, district and business district.

    Business hit with province != "": everything from the business dictionary.
    Business hit with province == "": names from the area when it hits (else
    ""), biz from the business dictionary.  Business miss: names from the area
    (else ""), biz "".  The three names move together; never NULL.
    """
    looked = lookup_area(lookup_biz(with_cells(events), biz_dict), area_table)
    bhit, ahit = F.col("_bhit"), F.col("_ahit")
    biz_named = bhit & (F.col("biz_province") != F.lit(""))
    placement = (
        F.when(biz_named, F.lit("biz"))
        .when(bhit & ahit, F.lit("biz_area"))
        .when(bhit, F.lit("biz_only"))
        .when(ahit, F.lit("area"))
        .otherwise(F.lit("none"))
    )
    names = F.when(biz_named, F.struct(*[F.col(f"biz_{c}").alias(c) for c in NAMES])).when(
        ahit, F.struct(*[F.col(f"area_{c}").alias(c) for c in NAMES])
    ).otherwise(F.struct(*[F.lit("").alias(c) for c in NAMES]))
    biz = F.when(bhit, F.col("biz_biz")).otherwise(F.lit(""))
    out = looked.withColumn("_names", names).withColumn("biz", biz)
    if keep_placement:
        out = out.withColumn("placement", placement)
    cols = [c for c in events.columns] + [F.col("_names")[c].alias(c) for c in NAMES] + ["biz"]
    if keep_placement:
        cols.append("placement")
    return out.select(*cols)


def unresolved_points(ods: DataFrame) -> DataFrame:
    """Coordinates of events whose province is blank ("" or only white space); repeats kept."""
    return ods.filter(is_blank(F.col("province"))).select(
        F.col("longtitude").alias("lng"), F.col("latitude").alias("lat")
    )


def unresolved_cells(unresolved: DataFrame) -> DataFrame:
    """Unresolved points grouped by geohash-5 cell: all points and distinct points."""
    cells = unresolved.select(geohash(F.col("lat"), F.col("lng"), 5).alias("geo5"), "lng", "lat")
    return cells.groupBy("geo5").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.struct("lng", "lat")).alias("distinct_points"),
    )
