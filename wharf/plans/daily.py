"""The stored warehouse: loaded one folder day at a time, and rid of people who ask for it.

Every table replaces whole partitions at once (``wharf.plans.versions``), and each step of a load or
an erasure gives the same result when it is repeated.  A run that breaks off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.strings import is_usable
from wharf.operators import identity
from wharf.operators.bounded import broadcast_if_small
from wharf.plans import ingest, traffic
from wharf.plans.reports import SHANGHAI
from wharf.plans.versions import VersionedTable
from wharf.plans.workspace import materialize
from wharf.schemas import DWD_SCHEMA, ODS_COLUMNS

_REPORT = [T.StructField(c, T.StringType()) for c in ("dateStr", "urlct", "province")] + [T.StructField("page_views", T.LongType())]


class Warehouse:
    """The stored events, rejected lines, page views and traffic report in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = VersionedTable(spark, f"{path}/ods_events")
        self.rejects = ingest.quarantine(spark, f"{path}/event_log_rejects")
        self.views = VersionedTable(spark, f"{path}/traffic_detail", DWD_SCHEMA)
        #: What each folder day adds to the report; late events count on earlier local days.
        self.counts = VersionedTable(spark, f"{path}/traffic_counts", T.StructType([*_REPORT, T.StructField("dt", T.StringType())]))
        self.report = VersionedTable(spark, f"{path}/daily_traffic_by_category", T.StructType(_REPORT), "dateStr")

    def load_day(self, day: str, lines: DataFrame, dims: ingest.Dimensions, rules: DataFrame, tz: str = SHANGHAI) -> None:
        """Sets everything that comes from the lines of one folder day, and the report."""
        ingest.store_lines(lines, dims, self.events, self.rejects, [day])
        self.set_views([day], rules, tz)

    def set_views(self, days: list[str], rules: DataFrame, tz: str = SHANGHAI) -> None:
        """Builds the page views of ``days`` from their stored events, and the report from counts."""
        self.views.replace(traffic.traffic_detail(self.events.read(days), rules, tz), days)
        counted = self.views.read(days).groupBy("dt", "dateStr", "urlct", "province").agg(F.count("*").alias("page_views"))
        self.counts.replace(counted, days)
        summed = self.counts.read().groupBy("dateStr", "urlct", "province").agg(F.sum("page_views").alias("page_views"))
        self.report.replace(summed, list(self.report.partitions()))

    def history(self) -> DataFrame:
        """How each local day's page views grew from folder day to folder day: ``dt, dateStr, added, total``."""
        added = self.counts.read().groupBy("dt", "dateStr").agg(F.sum("page_views").alias("added"))
        so_far = Window.partitionBy("dateStr").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
        return added.select("dt", "dateStr", "added", F.sum("added").over(so_far).alias("total"))

    def erase(self, accounts: DataFrame, rules: DataFrame, tz: str = SHANGHAI) -> list[str]:
        """Erases the events and page views of the people who hold one of ``accounts``; returns the days rewritten.

        A person is a group of identifiers that occur together.  Events without an identifier go if
        their session also has an erased event.  Only days that lose rows are written anew.
        """
        events = self.events.read()
        nodes, edges = identity.star_edges(identity.identifiers(events))
        people = materialize(identity.components(nodes, edges), "people")
        asked = accounts.select(F.concat(F.lit("account:"), "account").alias("node")).distinct()
        groups = people.join(asked, "node", "left_semi").select("component").distinct()
        gone = materialize(people.join(groups, "component", "left_semi").select(F.col("node").alias("_node")), "erased-identifiers")
        if gone.isEmpty():
            return []
        # All identifiers of an event belong to one group, so its least one decides.
        keyed = events.withColumn("_least", F.array_min(identity.node_names()))
        gone = broadcast_if_small(gone)
        erased = keyed.join(gone, F.col("_least") == F.col("_node"), "left_semi")
        traces = materialize(erased.select("dt", F.when(is_usable("sessionId"), F.col("sessionId")).alias("_session")).distinct(), "erased-sessions")
        sessions = broadcast_if_small(traces.select("_session").where("_session IS NOT NULL").distinct())
        nameless = keyed.where("_least IS NULL").join(sessions, F.col("sessionId") == F.col("_session"), "left_semi")
        days = sorted(r["dt"] for r in traces.select("dt").union(nameless.select("dt")).distinct().collect())
        known = keyed.where(F.col("dt").isin(days) & F.col("_least").isNotNull()).join(gone, F.col("_least") == F.col("_node"), "left_anti")
        unknown = keyed.where(F.col("dt").isin(days) & F.col("_least").isNull()).join(sessions, F.col("sessionId") == F.col("_session"), "left_anti")
        self.events.replace(known.unionByName(unknown).select(*ODS_COLUMNS), days)
        self.set_views(days, rules, tz)
        return days
