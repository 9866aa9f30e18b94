"""Zones of busy neighbouring geohash cells that a dictionary of business districts lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.geohash import cell_numbers
from wharf.functions.strings import is_usable
from wharf.operators.geo import NAMES, lookup_area, lookup_biz, with_cells
from wharf.operators.identity import components
from wharf.plans.workspace import materialize

LEAST_VISITORS = 5
#: Longitude cells of a geohash of six characters; beyond the last comes the first.
_AROUND = 1 << 15


def new_zones(events: DataFrame, biz_dict: DataFrame, area_table: DataFrame, least: int = LEAST_VISITORS) -> DataFrame:
    """One row per zone: busiest cell with its area, number of cells, distinct visitors and events.

    A cell is busy with ``least`` visitors.  Cells that touch, also at a corner and across the
    180th meridian, belong together.
    """
    placed = with_cells(events.where(is_usable("cookieid") & ~((F.col("longtitude") == 0) & (F.col("latitude") == 0))))
    unknown = lookup_biz(placed, biz_dict).where("NOT _bhit")
    x, y = cell_numbers(F.col("latitude"), F.col("longtitude"), 6)
    visits = materialize(unknown.groupBy("geo6", x.alias("x"), y.alias("y"), "cookieid").agg(F.count("*").alias("events")), "visits")
    busy = materialize(visits.groupBy("geo6", "x", "y").agg(F.count("*").alias("visitors")).where(F.col("visitors") >= least), "busy-cells")

    # Four of the eight neighbours are enough, as the other four see the cell as theirs.
    steps = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in [(1, 0), (1, 1), (0, 1), (-1, 1)]))
    beside = busy.select(F.col("geo6").alias("one"), "x", "y", F.explode(steps).alias("step"))
    beside = beside.select("one", F.pmod(F.col("x") + F.col("step.dx"), F.lit(_AROUND)).alias("x"), (F.col("y") + F.col("step.dy")).alias("y"))
    pairs = beside.join(busy, ["x", "y"])
    edges = pairs.select(F.greatest("one", "geo6").alias("src"), F.least("one", "geo6").alias("dst")).distinct()
    zones = materialize(components(busy.select(F.col("geo6").alias("node")), edges), "zones").select(F.col("node").alias("geo6"), F.col("component").alias("zone"))

    best = F.min(F.struct((-F.col("visitors")).alias("less"), F.col("geo6")))["geo6"].alias("geo")
    cells = busy.join(zones, "geo6").groupBy("zone").agg(F.count("*").alias("cells"), best)
    people = visits.join(zones, "geo6").groupBy("zone", "cookieid").agg(F.sum("events").alias("events"))
    totals = people.groupBy("zone").agg(F.count("*").alias("visitors"), F.sum("events").alias("events"))
    named = lookup_area(cells.join(totals, "zone").withColumn("geo5", F.substr("geo", F.lit(1), F.lit(5))), area_table)
    return named.select("geo", *(F.coalesce(f"area_{c}", F.lit("")).alias(c) for c in NAMES), "cells", "visitors", "events")
