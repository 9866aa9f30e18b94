"""Drops lines that many documents repeat, with an index of line hashes kept in sorted runs.

A line's key is the line without ASCII blanks at its ends and with A-Z in lower case.  A key of
20 characters or more that stands in at least three documents stays only in the one with the
largest id.

Documents are indexed in batches, largest ids first.  Each batch aggregates its keys to a run:
hash, number of documents, largest id, in order of the hash.  Keys that an earlier run has
already settled (enough documents, and the largest id is known) are merge-anti-joined away, so
a line that everybody repeats is stored only a few times.  Four runs of one level are merged to
one of the next, so an index of many batches stays a handful of runs.

Every row counts as a document, so exact repeats of a row count too, and all rows with the
largest id keep the line.  A null id is smaller than all others.  Null and empty texts are one
empty line.  Everything is built-in column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.membership import parted
from wharf.llm.quality import let
from wharf.plans.workspace import materialize

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: Batches that a whole table is indexed in, and runs of a level that are merged to one.
BATCHES = 4
RUNS_PER_LEVEL = 4
#: Keys that hold more than this share of all places are joined by broadcast; at most 1000 can.
HOT_SHARE = 0.001

_KEY = ["h", "g"]


def ascii_lower(text: Column) -> Column:
    """Only A-Z in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_hashes(text: Column) -> Column:
    """For each line, 96 bits that stand for its key; NULL for short ones."""

    def hashed(key: Column) -> Column:
        return F.when(F.char_length(key) >= LEAST_CHARS, F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g")))

    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: let(F.btrim(line, F.lit(BLANKS)), hashed))


@dataclass
class LineIndex:
    """Runs of ``h, g, docs, last``, each with its level.  Batches come in descending order of ids."""

    spark: SparkSession
    runs: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, keys: DataFrame) -> None:
        """Adds a batch of ``id, h, g``, one row for each document and key."""
        own = keys.groupBy(*_KEY).agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        for _, run in self.runs:
            own = own.join(run.where(F.col("docs") >= LEAST_DOCUMENTS).select(*_KEY).hint("merge"), _KEY, "left_anti")
        self._store(0, own)
        level = 0
        while sum(at == level for at, _ in self.runs) >= RUNS_PER_LEVEL:
            full = [run for at, run in self.runs if at == level]
            self.runs = [r for r in self.runs if r[0] != level]
            self._store(level + 1, merged(full))
            level += 1

    def _store(self, level: int, run: DataFrame) -> None:
        self.runs.append((level, materialize(run.sortWithinPartitions(*_KEY), f"lines-{level}")))

    def repeated(self) -> DataFrame:
        """The keys that enough documents hold."""
        runs = [run for _, run in self.runs]
        whole = runs[0] if len(runs) == 1 else merged(runs)
        return whole.where(F.col("docs") >= LEAST_DOCUMENTS)


def merged(runs: list[DataFrame]) -> DataFrame:
    """One run that counts what several hold."""
    return reduce(DataFrame.unionAll, runs).groupBy(*_KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def lost_places(hashed: DataFrame, repeated: DataFrame) -> DataFrame:
    """``id, digest, lost``: the lines that each text loses, counted from 0."""
    places = hashed.select("id", "digest", F.posexplode("hashes").alias("at", "line")).where("line IS NOT NULL").select("id", "digest", "at", "line.*")
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") > HOT_SHARE * total
    lost = repeated.select(*_KEY, "last", hot.alias("hot"))
    # A key that a large part of all documents hold would gather them in one task.
    common = F.broadcast(lost.where("hot").select(*_KEY, F.col("last").alias("hot_last")))
    marked = places.join(common, _KEY, "left")
    known = marked.where("hot_last IS NOT NULL").select("id", "digest", "at", F.col("hot_last").alias("last"))
    other = marked.where("hot_last IS NULL").join(lost.where("NOT hot"), _KEY).select("id", "digest", "at", "last")
    return known.unionAll(other).where("id < last").groupBy("id", "digest").agg(F.collect_set("at").alias("lost"))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Columns: the key, the text that is left, ``n_lines`` before and ``n_dropped``."""
    # Null ids get the smallest number, which no document needs to have for itself.
    least = -(1 << 63)
    rows = documents.select(F.col(f"`{key}`").alias("given"), F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(least)).alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    hashed = materialize(rows.select("id", "digest", line_hashes(F.col("text")).alias("hashes")), "line-hashes")

    cuts = hashed.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else []
    bounds = [None, *sorted(set(cuts or []), reverse=True), None]
    index = LineIndex(documents.sparkSession)
    for above, below in zip(bounds[1:], bounds, strict=False):
        batch = hashed if above is None else hashed.where(F.col("id") > above)
        batch = batch if below is None else batch.where(F.col("id") <= below)
        index.add(batch.select("id", F.explode(F.array_distinct("hashes")).alias("line")).where("line IS NOT NULL").select("id", "line.*"))

    lost = materialize(lost_places(hashed, index.repeated()), "lost-lines")
    row = F.xxhash64("id", "digest")
    touched, whole = parted(rows, row, lost, row)
    lines = F.split("text", "\n")

    def left(found: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), F.coalesce("lost", F.array().cast("array<int>")))
        kept = F.array_join(F.transform(stay, lambda i: F.get(found, i)), "\n")
        return F.struct(kept.alias("text"), F.size(found).cast("long").alias("n_lines"), F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))

    cut = touched.join(lost.hint("shuffle_hash"), ["id", "digest"], "left").select(F.col("given").alias(key), F.inline(F.array(let(lines, left))))
    return cut.unionAll(whole.select(F.col("given").alias(key), "text", F.size(lines).cast("long"), F.lit(0).cast("long"))).withColumnRenamed("text", text)
