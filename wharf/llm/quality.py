"""Quality rules with thresholds that each language and source sets for itself.

Fixed rules reject texts that are too short or mostly repeat themselves.  The others
compare a document with its own kind: for every language and source, mergeable quantile
sketches describe the usual share of symbols, capitals and repeated lines, and a document
fails if it lies far above.  The fence stands on the lower half of the values, so a source
may hold up to half junk without raising it.  Small groups use their language's merged
sketch.  Everything is built-in column expressions; no row leaves the JVM.

Null texts count as empty and fail for want of words.  A missing language or source is a
group of its own.  Repeated rows are each judged, and each counts in the sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.plans.workspace import materialize

#: What separates words: ASCII blanks.
BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2
#: Documents that a language and source need for thresholds of their own.
LEAST_GROUP = 200
#: A value fails above the median by this many times the distance to the lower quartile ...
SPREADS = 6.0
#: ... and by this margin, so that groups without any spread tolerate single marks.
MARGINS = {"symbol_share": 0.1, "capital_share": 0.15, "repeated_line_share": 0.3}
#: Shares well below 1 / FINEST count as none; BINS bins lead from one share to e times as much.
FINEST, BINS = 1000, 500


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once for all its uses."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more, each word once."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
        )

    def covered(places: Column) -> Column:
        added = F.transform(places, lambda p, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get(places, i - 1))))
        return F.aggregate(added, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        same = F.transform(
            ordered,
            lambda w, i: F.when(
                F.coalesce(F.get(ordered, i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == w["h"], F.lit(False)), w["i"]
            ),
        )
        return let(F.array_sort(F.array_compact(same)), covered)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(F.sort_array(placed), repeats))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def measures(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Columns: the key, ``lang``, ``source``, the counts of each text, and ``base_failed``."""
    chosen = documents.select(F.col(key).alias("__key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    value = F.col("__text")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.filter(F.split(value, BLANKS), lambda w: w != "")
    counted = F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("__words"),
        F.char_length(F.translate(value, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.char_length(value) - F.char_length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.char_length(value) - F.char_length(F.regexp_replace(value, "\\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("__lines"),
    )
    # Behind a generator, filters on the counts cannot make Spark count the text again.
    counts = chosen.select("__key", "lang", "source", F.inline(F.array(counted)))
    flat = counts.select(F.col("__key").alias(key), "lang", "source", "__words.*", "word_chars", "n_symbols", "n_capitals", "__lines.*")
    return flat.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def shares(measured: DataFrame) -> DataFrame:
    """Adds the shares that thresholds apply to; texts without words have none."""
    return measured.withColumns(
        {
            "symbol_share": F.try_divide(F.col("n_symbols"), F.col("n_words")),
            "capital_share": F.try_divide(F.col("n_capitals"), F.col("word_chars")),
            "repeated_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
        }
    )


def histogram_bin(share: Column) -> Column:
    """The bin of a share: bins start at zero and widen by 0.2 % each, so few cover any value."""
    return F.round(F.log1p(share * FINEST) * BINS).cast("int")


def quantiles(histograms: DataFrame, group: list[str]) -> DataFrame:
    """``measure, n, low`` and ``middle`` of each group, read off the counts of its bins."""
    order = Window.partitionBy(*group, "measure").orderBy("bin")
    merged = histograms.groupBy(*group, "measure", "bin").agg(F.sum("n").alias("n")).withColumn("up_to", F.sum("n").over(order))
    sized = merged.withColumn("total", F.sum("n").over(Window.partitionBy(*group, "measure")))
    value = F.expm1(F.col("bin") / BINS) / FINEST
    at = [F.min(F.when(F.col("up_to") >= q * F.col("total"), value)).alias(name) for q, name in ((0.25, "low"), (0.5, "middle"))]
    return sized.groupBy(*group, "measure").agg(F.first("total").alias("n"), *at)


def thresholds(shared: DataFrame) -> DataFrame:
    """One row for each language and source, with the highest share that passes.

    The sketches are histograms.  They merge by adding counts, so the same rows give the same
    thresholds however Spark splits them.
    """
    bins = F.array(*(F.struct(F.lit(c).alias("measure"), histogram_bin(F.col(c)).alias("bin")) for c in MARGINS))
    each = shared.where("n_words > 0").select("lang", "source", F.inline(bins))
    histograms = materialize(each.groupBy("lang", "source", "measure", "bin").agg(F.count("*").alias("n")), "histograms")
    own = quantiles(histograms, ["lang", "source"])
    whole = quantiles(histograms, ["lang"]).select(F.col("lang").alias("__lang"), F.col("measure").alias("__measure"), F.col("low").alias("__low"), F.col("middle").alias("__middle"))
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("__lang")) & (F.col("measure") == F.col("__measure")))
    is_large = F.col("n") >= LEAST_GROUP
    middle, low = (F.when(is_large, F.col(c)).otherwise(F.col(f"__{c}")) for c in ("middle", "low"))
    fence = middle + SPREADS * (middle - low)
    return both.groupBy("lang", "source").agg(*(F.max(F.when(F.col("measure") == c, fence + margin)).alias(f"most_{c}") for c, margin in MARGINS.items()))


def verdicts(shared: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``kept``: whether the fixed rules and the group's thresholds all hold."""
    limits = materialize(limits, "thresholds").withColumnsRenamed({"lang": "__lang", "source": "__source"})
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    within = ~F.col("base_failed")
    for name in MARGINS:
        within = within & F.coalesce(F.col(name) <= F.col(f"most_{name}"), F.lit(True))
    return shared.join(limits, same, "left").withColumn("kept", within).drop("__lang", "__source")


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The measures of every document with ``kept``, the verdict of all rules."""
    shared = shares(materialize(measures(documents, key, text, lang, source), "measures"))
    return verdicts(shared, thresholds(shared))


def keep_good(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows that all rules keep, with the columns they came with.

    Texts are measured once for the thresholds and once more for the verdict, which costs
    less than shuffling them to join it.
    """
    measured = measures(documents.withColumn("__key", F.lit(0)), "__key", text, lang, source)
    limits = thresholds(shares(materialize(measured, "measures")))
    rows = documents.select(F.struct("*").alias("__row"), F.col(text).alias("__text"), F.col(lang).alias("__lang"), F.col(source).alias("__source"))
    judged = verdicts(shares(measures(rows, "__row", "__text", "__lang", "__source")), limits)
    return judged.where("kept").select("__row.*")
