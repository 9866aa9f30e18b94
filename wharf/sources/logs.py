"""Raw log folders: one folder per day of text files, plain or gzip-compressed.

Files are read line by line (split on ``\\n`` only, so no character of a line
changes); the day comes from the name of each file's folder, either
``2026-03-01`` or ``log_day=2026-03-01``.  Compressed files are decompressed
by the text source itself (one task per ``.gz`` file, as gzip cannot be split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DAY_FOLDER = r"/(?:log_day=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"


def read_log_folders(spark: SparkSession, root: str, with_file: bool = False) -> DataFrame:
    """Lines of every file under ``root`` as ``log_day, value`` (and ``source_file`` if asked)."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    path = F.col("_metadata.file_path")
    day = F.regexp_extract(path, _DAY_FOLDER, 1)
    if with_file:
        return raw.select(day.alias("log_day"), path.alias("source_file"), "value")
    return raw.select(day.alias("log_day"), "value")


def write_log_folders(lines: DataFrame, root: str, compression: str | None = None) -> None:
    """Append ``lines`` (``log_day, value``) as text files in one folder per day."""
    writer = lines.select("log_day", "value").write.mode("append").partitionBy("log_day")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(root)
