"""Plain-file inputs: URL rules as headerless CSV, word lists and SQL dumps as text.

Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_RULES_SCHEMA = "prefix string, ct string"


# Values are always quoted and quotes doubled, so blanks, commas, backslashes and line breaks
# survive; a missing value is written as \N, which tells it from an empty one.  A text \N gets
# a backslash more.
_NULL_TEXT = r"^(\\+N)$"
_CSV = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_url_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """URL category rules from headerless CSV: ``prefix, ct`` (values kept as written)."""
    rules = spark.read.schema(URL_RULES_SCHEMA).options(**_CSV).csv(path)
    return rules.select(*(F.regexp_replace(c, r"^\\(\\+N)$", "$1").alias(c) for c in rules.columns))


def write_url_rules_csv(rules: DataFrame, path: str) -> None:
    """Write ``prefix, ct`` rules as headerless CSV (overwrites ``path``)."""
    told = (F.regexp_replace(c, _NULL_TEXT, r"\\$1").alias(c) for c in ("prefix", "ct"))
    rules.select(*told).write.mode("overwrite").options(**_CSV).csv(path)


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A word list, one word per line, as ``word`` (lines kept exactly; split on ``\\n`` only)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))


def read_dump_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a SQL dump as ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines of day folders under ``root`` as ``log_day, source_file, value``."""
    from wharf.sources.logs import read_log_folders

    return read_log_folders(spark, root, with_file=True)
