"""URL category rules and longest-prefix categorisation.

Rules are deduplicated to one category per prefix.  Matching is literal and
case-sensitive (``%`` and ``_`` are ordinary characters), and the longest
matching prefix wins.  Rather than a nested-loop ``startswith`` join, each
distinct prefix length gets one broadcast hash join on ``substr(url, 1, L)``,
so page views keep their row count, are never shuffled, and each probe is a
hash lookup.  Only the distinct prefix lengths (a handful of integers) reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.bounded import TooLarge, broadcast_if_small, small_values

OTHER = "其他"  # the default category, "other"
# More distinct prefix lengths than this would make the join chain too long.
MAX_PREFIX_LENGTHS = 256


def rule_dictionary(rules: DataFrame) -> DataFrame:
    """One row per distinct non-NULL prefix; ``ct`` is its greatest non-NULL category."""
    return rules.filter(F.col("prefix").isNotNull()).groupBy("prefix").agg(F.max("ct").alias("ct"))


def with_winning_rule(
    df: DataFrame, url_col: str, rule_dict: DataFrame, max_lengths: int = MAX_PREFIX_LENGTHS
) -> DataFrame:
    """Add ``_rule_prefix`` and ``_rule_ct``: the longest rule prefix that ``url_col`` starts with.

    Both are NULL when no rule matches.  With at most ``max_lengths`` distinct
    prefix lengths, each length is one broadcast hash join on
    ``substr(url, 1, L)``; beyond that, ``_winning_rule_by_join`` is used.
    """
    sized = rule_dict.select("prefix", "ct", F.char_length("prefix").alias("_len"))
    try:
        lengths = small_values(sized, "_len", max_lengths)
    except TooLarge:
        return _winning_rule_by_join(df, url_col, rule_dict)
    rules = broadcast_if_small(sized)
    url = F.col(url_col)
    out = df
    matched_prefix: Column = F.lit(None).cast("string")
    matched_ct: Column = F.lit(None).cast("string")
    for i, length in enumerate(sorted(lengths)):
        r = rules.alias(f"_r{i}")
        key = (F.substr(url, F.lit(1), F.lit(length)) == F.col(f"_r{i}.prefix")) & (
            F.col(f"_r{i}._len") == F.lit(length)
        )
        out = out.join(r, key, "left")
        hit = F.col(f"_r{i}.prefix").isNotNull()
        matched_prefix = F.when(hit, F.col(f"_r{i}.prefix")).otherwise(matched_prefix)
        matched_ct = F.when(hit, F.col(f"_r{i}.ct")).otherwise(matched_ct)
    return out.select(*[F.col(c) for c in df.columns], matched_prefix.alias("_rule_prefix"), matched_ct.alias("_rule_ct"))


def _winning_rule_by_join(df: DataFrame, url_col: str, rule_dict: DataFrame) -> DataFrame:
    """Longest matching rule for rule tables with very many prefix lengths.

    Each distinct URL proposes all of its prefixes (lengths 0..n), an
    equi-join with the rules keeps those that are rules, the longest wins per
    URL, and the result is joined back to the rows by URL.
    """
    distinct = df.select(F.col(url_col).alias("_u")).filter(F.col("_u").isNotNull()).distinct()
    cands = distinct.select("_u", F.explode(F.sequence(F.lit(0), F.char_length("_u"))).alias("_l")).select(
        "_u", "_l", F.substr(F.col("_u"), F.lit(1), F.col("_l")).alias("_cand")
    )
    hits = cands.join(broadcast_if_small(rule_dict), F.col("_cand") == F.col("prefix"))
    best = hits.groupBy("_u").agg(F.max_by(F.struct("prefix", "ct"), F.col("_l")).alias("_w"))
    lookup = best.select("_u", F.col("_w.prefix").alias("_rule_prefix"), F.col("_w.ct").alias("_rule_ct"))
    return df.join(lookup, F.col(url_col) == F.col("_u"), "left").drop("_u")


def categorise(
    df: DataFrame, url_col: str, rule_dict: DataFrame, out_col: str = "urlct", max_lengths: int = MAX_PREFIX_LENGTHS
) -> DataFrame:
    """Add ``out_col``: the category of the longest matching prefix, else ``其他``."""
    matched = with_winning_rule(df, url_col, rule_dict, max_lengths)
    return matched.withColumn(out_col, _category()).drop("_rule_prefix", "_rule_ct")


def _category() -> Column:
    return F.when(F.col("_rule_prefix").isNotNull(), F.coalesce(F.col("_rule_ct"), F.lit(OTHER))).otherwise(F.lit(OTHER))


def winning_rules(page_views: DataFrame, rule_dict: DataFrame) -> DataFrame:
    """Each distinct page-view URL with its longest matching rule prefix (or NULL) and category."""
    matched = with_winning_rule(page_views.select("url").distinct(), "url", rule_dict)
    return matched.select("url", F.col("_rule_prefix").alias("prefix"), _category().alias("urlct"))


def url_categories(page_views: DataFrame, rule_dict: DataFrame) -> DataFrame:
    """Category of each distinct page-view URL."""
    return categorise(page_views.select("url").distinct(), "url", rule_dict)


def rule_coverage(page_views: DataFrame, rule_dict: DataFrame) -> DataFrame:
    """Page views won by each rule (longest matching prefix), including rules that win none."""
    won = (
        with_winning_rule(page_views.select("url"), "url", rule_dict)
        .filter(F.col("_rule_prefix").isNotNull())
        .groupBy(F.col("_rule_prefix").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return rule_dict.join(won, "prefix", "left").select(
        "prefix", "ct", F.coalesce(F.col("page_views"), F.lit(0)).cast("bigint").alias("page_views")
    )
