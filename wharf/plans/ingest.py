"""The ODS ingest: raw log lines to cleaned, geo-enriched, keyword-tagged events.

Pipeline per batch of lines (one or more folder days):

    classify (envelope, JSON, fields, identity, coordinates)
      -> geo enrich (broadcast dictionaries) -> title keywords
      -> one write, whose accepted events become ODS partitions by dt (= folder day)
         and whose rejected lines become quarantine partitions by log_day
      -> unresolved coordinates, read back from the written ODS -> 'lng,lat' text

Events are never shuffled: every step is narrow or a broadcast probe, so the
job scales with the number of input splits and is insensitive to key skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wharf.functions.strings import is_blank
from wharf.operators import geo, keywords, parsing
from wharf.operators.bounded import TooLarge, broadcast_if_small
from wharf.plans.versions import VersionedTable, replace_together
from wharf.schemas import ODS_COLUMNS, REJECT_SCHEMA
from wharf.sources import tables as T


# More words than a list can have here.
UNBOUNDED = 2**31 - 2


@dataclass
class Dimensions:
    """Lookup inputs of the ingest, already reduced to their lookup form.

    ``stops`` and ``lexicon_pattern`` are the inlined forms; they are None
    when the word lists exceed the inline bound, and keywords then come from
    joins against ``stop_words`` / ``lexicon``.
    """

    biz: DataFrame
    area: DataFrame
    stops: list[str] | None
    stop_words: DataFrame
    lexicon_pattern: str | None = None
    lexicon: DataFrame | None = None

    @property
    def inline_keywords(self) -> bool:
        return self.stops is not None and (self.lexicon is None or self.lexicon_pattern is not None)


def load_dimensions(
    spark: SparkSession, tables_dir: str, with_lexicon: bool = False, inline_limit: int | None = None
) -> Dimensions:
    """Read and reduce the lookup dimensions.

    The reduced dictionaries are cached: they are a few thousand rows at any
    event volume, and every broadcast built from them then reads memory
    instead of re-running their aggregation.
    """
    area_dict = geo.area_dictionary(T.read_table(spark, tables_dir, T.AREA_POINTS))
    stop_words = T.read_table(spark, tables_dir, T.STOP_WORDS)
    try:
        stops = keywords.stop_list(stop_words, inline_limit)
    except TooLarge:
        stops = None
    lexicon = pattern = None
    if with_lexicon:
        lexicon = T.read_table(spark, tables_dir, T.LEXICON_WORDS)
        try:
            pattern = keywords.lexicon_regex(lexicon, inline_limit)
        except TooLarge:
            pattern = None
    return Dimensions(
        biz=geo.biz_dictionary(T.read_table(spark, tables_dir, T.BIZ_DISTRICTS)).cache(),
        area=geo.area_lookup_table(area_dict).cache(),
        stops=stops,
        stop_words=stop_words,
        lexicon_pattern=pattern,
        lexicon=lexicon,
    )


def inlined_word_lists(dims: Dimensions) -> tuple[list[str], str | None]:
    """Stop words and lexicon pattern of any size, for streams: they cannot join title tables."""
    if dims.inline_keywords:
        return dims.stops, dims.lexicon_pattern
    stops = keywords.stop_list(dims.stop_words, UNBOUNDED)
    return stops, None if dims.lexicon is None else keywords.lexicon_regex(dims.lexicon, UNBOUNDED)


def _placed_and_tagged(events: DataFrame, dims: Dimensions) -> DataFrame:
    """``events`` (``log_day`` + event columns) with places and title keywords."""
    placed = geo.enrich(events, dims.biz, dims.area)
    if dims.inline_keywords or events.isStreaming:
        return keywords.tag_event_titles(placed, *inlined_word_lists(dims))
    titles = placed.select(F.col("event").getItem("title").alias("title"))
    table = keywords.keyword_table_by_join(titles, dims.stop_words, dims.lexicon)
    return keywords.tag_event_titles_from_table(placed, table)


def ods_from_accepted(accepted: DataFrame, dims: Dimensions) -> DataFrame:
    """Enrich and tag accepted events (``log_day`` + event columns) into ODS rows."""
    return _placed_and_tagged(accepted, dims).withColumn("dt", F.col("log_day")).select(*ODS_COLUMNS)


def events_and_rejects(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """One row for each line, so that both outputs come from one parse.

    ``kind`` is ``ods`` or ``quarantine`` and ``day`` the folder day.  ODS rows have the ODS columns
    (but ``dt``), quarantined ones ``source_file``, ``value`` and ``reject_reason``; others are NULL.
    """
    accepted = F.col("reject_reason").isNull()
    return _placed_and_tagged(parsing.classify_lines(lines), dims).select(
        *[F.when(accepted, F.col(c)).alias(c) for c in ODS_COLUMNS if c != "dt"],
        F.when(~accepted, F.col("source_file")).alias("source_file"),
        F.when(~accepted, F.col("value")).alias("value"),
        "reject_reason",
        F.when(accepted, F.lit("ods")).otherwise(F.lit("quarantine")).alias("kind"),
        F.col("log_day").alias("day"),
    )


def placed_events(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Accepted events with their places, for reports that use no title keywords."""
    placed = geo.enrich(parsing.accepted_events(parsing.classify_lines(lines)), dims.biz, dims.area)
    return placed.withColumn("dt", F.col("log_day")).select(*ODS_COLUMNS)


def ods_events(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """ODS rows of ``lines`` (lazy; nothing is written)."""
    return ods_from_accepted(parsing.accepted_events(parsing.classify_lines(lines)), dims)


def read_lines(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Log lines of the given folder days (all days when ``days`` is None)."""
    lines = T.read_table(spark, tables_dir, T.LOG_LINES)
    if days is not None:
        lines = lines.filter(F.col("log_day").isin(*days))
    return T.spread_over_cores(lines, cluster_by=["log_day"], spread_by=["value"])


def write_partitions(
    df: DataFrame, path: str, partition_col: str, days: list[str] | None = None, file_format: str = "parquet"
) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing the partitions it holds and no others.

    With ``days``, each of those days is replaced: one that holds rows from an
    earlier run but receives none now becomes empty.
    """
    spark = df.sparkSession
    written = Observation()
    seen = df.observe(written, F.collect_set(F.col(partition_col)).alias("days"))
    writer = seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).format(file_format).save(path)
    if days is None:
        return
    nothing = spark.createDataFrame([], df.drop(partition_col).schema)
    for day in sorted(set(days) - set(written.get["days"])):
        folder = f"{path}/{partition_col}={day}"
        if _exists(spark, folder):
            nothing.write.mode("overwrite").format(file_format).save(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def read_ods(spark: SparkSession, path: str) -> DataFrame:
    """The stored ODS events, with the declared schema (``dt`` stays a string)."""
    return VersionedTable(spark, path).read()


def quarantine(spark: SparkSession, path: str) -> VersionedTable:
    """The stored rejected lines in folder ``path``."""
    return VersionedTable(spark, path, REJECT_SCHEMA, "log_day")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The stored rejected lines with their reasons."""
    return quarantine(spark, path).read()


def export_unresolved(ods: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write unresolved coordinates as ``lng,lat`` text lines, one folder per batch day."""
    points = ods.filter(is_blank(F.col("province"))).select(
        F.concat_ws(",", F.col("longtitude").cast("string"), F.col("latitude").cast("string")).alias("value"),
        "dt",
    )
    write_partitions(points, path, "dt", days, "text")


def read_unresolved(spark: SparkSession, path: str) -> DataFrame:
    """The exported coordinates as numbers: ``lng, lat``."""
    parts = F.split("value", ",")
    points = spark.read.schema("value string, dt string").text(path)
    return points.select(parts[0].cast("double").alias("lng"), parts[1].cast("double").alias("lat"))


@dataclass
class IngestPaths:
    ods: str
    quarantine: str
    unresolved: str


def run_ingest(lines: DataFrame, dims: Dimensions, paths: IngestPaths) -> None:
    """Ingest a batch of lines: ODS, quarantine and unresolved export.

    Each output replaces exactly the partitions of the batch's days, so a
    rerun changes nothing and a corrected rerun leaves no old rows.  ODS rows
    and rejects come from one pass over the log; unresolved points are read
    back from the written ODS.
    """
    spark = lines.sparkSession
    days = [r["log_day"] for r in lines.select("log_day").distinct().collect()]
    events = VersionedTable(spark, paths.ods)
    store_lines(lines, dims, events, quarantine(spark, paths.quarantine), days)
    export_unresolved(events.read(days), paths.unresolved, days)


def store_lines(lines: DataFrame, dims: Dimensions, events: VersionedTable, rejects: VersionedTable, days: list[str]) -> None:
    """Replaces ``days`` of the stored events and rejected lines with what ``lines`` hold."""
    replace_together(events_and_rejects(lines, dims), "kind", "day", {"ods": events, "quarantine": rejects}, days)


def fill_places(table: VersionedTable, located: DataFrame) -> list[str]:
    """Gives stored events without a province the place of their coordinates, and returns the days rewritten.

    ``located`` has ``lng, lat, province, city, district``, one row for each coordinate; rows with
    a blank province are ignored.  Only days with an event that gains a place are rewritten, so a
    second run writes nothing.
    """
    names = ["province", "city", "district"]
    found = located.where(~is_blank(F.col("province"))).select("lng", "lat", F.struct(*names).alias("_place"))
    found = broadcast_if_small(found)
    stored = table.read()
    same = (F.col("longtitude") == F.col("lng")) & (F.col("latitude") == F.col("lat"))
    gaining = stored.where(is_blank(F.col("province"))).join(found, same, "left_semi")
    days = sorted(r["dt"] for r in gaining.select("dt").distinct().collect())
    if not days:
        return []
    rows = table.read(days)
    is_open = is_blank(F.col("province"))
    placed = rows.where(is_open).join(found, same, "left")
    filled = placed.select(*(F.coalesce(F.col("_place")[c], F.col(c)).alias(c) if c in names else F.col(c) for c in ODS_COLUMNS))
    return table.replace(rows.where(~is_open).unionByName(filled), days)
