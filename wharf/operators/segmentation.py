"""Forward maximum matching against a lexicon of any size, as joins.

The inline path (``wharf.functions.tokens.lexicon_pattern``) compiles the
lexicon into one regular expression; that suits lexicons of thousands of
entries.  For larger lexicons this module segments with joins instead:

1. texts are split into letter/digit tokens and each token into Han runs and
   non-Han pieces (all positions kept);
2. each distinct Han run proposes every substring of 2..L characters
   (L = longest lexicon entry), joined to the lexicon, so each start
   position learns its longest matching entry;
3. each run is walked from its start, taking the longest match or one
   character, with ``aggregate`` over the run's positions;
4. the segments replace the runs and the pieces are reassembled in order.

Runs are deduplicated before the candidate explosion, so a hot title costs
one segmentation, and the lexicon join is an ordinary shuffle (or broadcast)
join, so the lexicon size is not bounded by driver or executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.tokens import ALL_HAN_PATTERN, WORD_PATTERN
from wharf.operators.bounded import broadcast_if_small

_PIECE = r"\p{IsHan}+|[^\p{IsHan}]+"


def _run_segments(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``run, segments``: each distinct Han run cut by forward maximum matching."""
    words = lexicon.select("word").filter(F.col("word").rlike(ALL_HAN_PATTERN)).distinct()
    longest = words.agg(F.max(F.char_length("word"))).collect()[0][0] or 1
    n = F.char_length("run")
    cands = runs.select(
        "run", F.explode(F.sequence(F.lit(1), n)).alias("i")
    ).select(
        "run",
        "i",
        F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(F.lit(longest), n - F.col("i") + 1)))).alias("len"),
    ).filter(F.col("i") + F.col("len") - 1 <= n)
    hits = cands.join(
        broadcast_if_small(words), F.substr(F.col("run"), F.col("i"), F.col("len")) == F.col("word")
    ).groupBy("run", "i").agg(F.max("len").alias("len"))
    best = hits.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "len"))).alias("m"))
    walked = runs.join(best, "run", "left").select(
        "run",
        F.aggregate(
            F.sequence(F.lit(1), F.char_length("run")),
            F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("out")),
            lambda acc, i: F.when(
                i == acc["next"],
                F.struct(
                    (i + F.coalesce(F.try_element_at(F.col("m"), i), F.lit(1))).alias("next"),
                    F.array_append(
                        acc["out"], F.substr(F.col("run"), i, F.coalesce(F.try_element_at(F.col("m"), i), F.lit(1)))
                    ).alias("out"),
                ),
            ).otherwise(acc),
        )["out"].alias("segments"),
    )
    return walked


def segment_by_join(texts: DataFrame, lexicon: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, tokens``: letter/digit tokens of ``text_col`` with Han runs cut by the lexicon.

    Rows whose text has no token are returned with an empty array; NULL text
    gives NULL tokens.
    """
    tokens = texts.select(
        F.col(id_col).alias("_id"), F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0)).alias("tpos", "token")
    )
    pieces = tokens.select(
        "_id", "tpos", F.posexplode(F.regexp_extract_all(F.col("token"), F.lit(_PIECE), 0)).alias("ppos", "piece")
    ).withColumn("is_han", F.col("piece").rlike(ALL_HAN_PATTERN))
    runs = pieces.filter("is_han").select(F.col("piece").alias("run")).distinct()
    segmented = _run_segments(runs, lexicon)
    han = pieces.filter("is_han").join(segmented, pieces["piece"] == segmented["run"]).select(
        "_id", "tpos", "ppos", F.posexplode("segments").alias("spos", "part")
    )
    other = pieces.filter(~F.col("is_han")).select("_id", "tpos", "ppos", F.lit(0).alias("spos"), F.col("piece").alias("part"))
    parts = han.unionByName(other)
    ordered = parts.groupBy("_id").agg(
        F.array_sort(F.collect_list(F.struct("tpos", "ppos", "spos", "part"))).alias("_p")
    ).select(F.col("_id"), F.transform("_p", lambda x: x["part"]).alias("tokens"))
    base = texts.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_t"))
    return base.join(ordered, "_id", "left").select(
        F.col("_id").alias(id_col),
        F.when(F.col("_t").isNotNull(), F.coalesce(F.col("tokens"), F.array().cast("array<string>"))).alias("tokens"),
    )

