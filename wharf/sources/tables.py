"""Named Parquet inputs of the warehouse, one file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_LINES = "event_log_lines"
AREA_POINTS = "area_points"
BIZ_DISTRICTS = "biz_districts"
URL_RULES = "url_rules"
STOP_WORDS = "stop_words"
LEXICON_WORDS = "lexicon_words"
AREA_DUMP_LINES = "area_dump_lines"
ARTICLES = "articles"

INPUT_TABLES = (
    LOG_LINES,
    AREA_POINTS,
    BIZ_DISTRICTS,
    URL_RULES,
    STOP_WORDS,
    LEXICON_WORDS,
    AREA_DUMP_LINES,
    ARTICLES,
)


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread_over_cores(
    df: DataFrame, cluster_by: list[str] | None = None, spread_by: list[str] | None = None
) -> DataFrame:
    """``df`` redistributed when it has fewer partitions than the cluster has cores.

    CPU-heavy row work (JSON parsing, regex tokenising) on an input that
    arrives in a few large splits would otherwise use only a few cores.  A
    large input already has at least as many splits as cores and is returned
    untouched, so no shuffle is added at scale.  With ``cluster_by``, rows are
    range-partitioned on those columns plus a row hash: rows of one day stay
    together (few output files per partitioned write) while a hot day is still
    cut evenly across tasks; the hash covers ``spread_by`` (default: all
    columns), so name columns every consumer reads to keep column pruning.
    Without ``cluster_by``, rows are dealt round-robin.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if cluster_by:
        spread = F.xxhash64(*[F.col(c) for c in (spread_by or df.columns)])
        return df.repartitionByRange(2 * cores, *[F.col(c) for c in cluster_by], spread)
    return df.repartition(2 * cores)


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` and spread it over the cores if it arrives in too few splits."""
    return spread_over_cores(read_table(spark, root, name))
