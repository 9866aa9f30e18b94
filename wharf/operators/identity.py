"""Identity graph: connected components of co-occurring identifiers.

Each event links its non-empty identifiers (cookie, account, device, IMEI,
Android id).  Instead of every pair within a row, a row links each of its
identifiers to the row's least one (a star), and edges are deduplicated with
partial aggregation, so a crawler cookie seen in millions of rows contributes
each distinct edge once.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a couple of grouped aggregations and joins over the edge list,
and the number of rounds grows logarithmically with the graph size.  Every
round's edges are written to the shared folder, so lineage stays short.  The component label
is the least node name, which is what the algorithm converges to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.strings import has_visible_char
from wharf.plans.workspace import materialize

ID_COLUMNS = ["cookieid", "account", "deviceId", "imei", "androidId"]


def node_names() -> Column:
    """The array of an event's usable identifiers as ``type:value`` node names."""
    names = [
        F.when(
            F.col(c).isNotNull() & has_visible_char(F.col(c)) & (F.col(c) != "null"),
            F.concat(F.lit(c + ":"), F.col(c)),
        )
        for c in ID_COLUMNS
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def identifiers(events: DataFrame) -> DataFrame:
    """Per event, its node names as ``ids``."""
    return events.select(node_names().alias("ids"))


def star_edges(id_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and distinct edges (``src > dst``) linking each identifier to its row's least one."""
    sets = id_sets.filter(F.size("ids") >= 1).select(F.array_distinct("ids").alias("ids")).distinct()
    sets = materialize(sets, "id-sets")  # read for nodes and for edges
    nodes = sets.select(F.explode("ids").alias("node")).distinct()
    least = F.array_min("ids")
    edges = (
        sets.select(least.alias("dst"), F.explode("ids").alias("src"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("m"))
    mins = mins.select("src", F.least("src", "m").alias("m"))
    larger = both.filter(F.col("dst") > F.col("src")).join(mins, "src")
    return larger.select(F.col("dst").alias("src"), F.col("m").alias("dst")).filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # edges have src > dst: each node's smaller neighbours
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"))
    rewired = edges.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    to_min = mins.select("src", F.col("m").alias("dst"))
    return rewired.union(to_min).filter(F.col("src") != F.col("dst")).distinct()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node; component = least node name of its component."""
    current = materialize(edges, "edges")
    while True:
        after = materialize(_small_star(_large_star(current)), "edges")
        changed = (
            after.join(current, ["src", "dst"], "left_anti").limit(1).count()
            + current.join(after, ["src", "dst"], "left_anti").limit(1).count()
        )
        current = after
        if changed == 0:
            break
    # After convergence every non-root node points straight at its component's least node.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["src"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def identity_components(events: DataFrame) -> DataFrame:
    """One row per identifier: ``id_type, id_value, component``."""
    nodes, edges = star_edges(identifiers(events))
    labelled = components(nodes, edges)
    split = F.split(F.col("node"), ":", 2)
    return labelled.select(split[0].alias("id_type"), split[1].alias("id_value"), "component")

