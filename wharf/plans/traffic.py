"""The page-view detail (DWD) table: ODS page views with URL category and local date.

A page view is an ODS row whose ``eventType`` is exactly ``pg_view`` and whose
event map has a non-NULL ``url`` ("" passes).  Categorisation is a chain of
broadcast hash joins and the date is a pure expression, so building DWD is a
single narrow stage over ODS with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import DEFAULT_TZ, local_date
from wharf.operators import urls
from wharf.plans.ingest import write_partitions
from wharf.schemas import DWD_COLUMNS, DWD_SCHEMA
from wharf.sources import tables as T

PAGE_VIEW = "pg_view"


def page_view_rows(ods: DataFrame) -> DataFrame:
    """ODS rows that are page views carrying a URL."""
    return ods.filter((F.col("eventType") == PAGE_VIEW) & F.col("event").getItem("url").isNotNull())


def page_views(ods: DataFrame) -> DataFrame:
    """Page views as ``cookieid, commit_time, url, title``."""
    return page_view_rows(ods).select(
        "cookieid",
        "commit_time",
        F.col("event").getItem("url").alias("url"),
        F.col("event").getItem("title").alias("title"),
    )


def load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule dictionary, cached (a fixed table of rules, probed once per prefix length)."""
    return urls.rule_dictionary(T.read_table(spark, tables_dir, T.URL_RULES)).cache()


def traffic_detail(ods: DataFrame, rule_dict: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """DWD rows: ODS page views minus ``event``, plus ``urlct`` and ``dateStr`` in zone ``tz``."""
    views = page_view_rows(ods).withColumn("_url", F.col("event").getItem("url"))
    categorised = urls.categorise(views, "_url", rule_dict)
    return categorised.withColumn("dateStr", local_date(F.col("commit_time"), tz)).select(*DWD_COLUMNS)


def write_traffic(dwd: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write DWD partitioned by ``dt``; with ``days``, each of them is replaced, also by nothing."""
    write_partitions(dwd, path, "dt", days)


def read_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Read DWD back with its declared schema (``dt`` and ``dateStr`` stay strings)."""
    return spark.read.schema(DWD_SCHEMA).parquet(path).select(*DWD_COLUMNS)
