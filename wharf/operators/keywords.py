"""Title keyword extraction and the stop-word set.

Tokens are maximal runs of letters and digits (optionally with Han runs cut by
a lexicon); kept tokens are longer than one code point and equal no stop word,
compared exactly.  Order and repeats are kept, then joined by single spaces.
The stop list and lexicon are small fixed dimensions: after a size check they
are compiled into the expression, so keyword extraction runs per row inside
the JVM with no shuffle of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.tokens import ALL_HAN_PATTERN, keep_keywords, lexicon_pattern, lexicon_tokens, word_tokens
from wharf.operators.bounded import TooLarge, small_values
from wharf.operators.segmentation import segment_by_join

TITLE_KWDS = "title_kwds"


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, compared exactly (no trimming or case folding)."""
    return stop_words.select("word").filter(F.col("word").isNotNull()).distinct()


def stop_list(stop_words: DataFrame, max_values: int | None = None) -> list[str]:
    """The stop words as a size-checked Python list, for inlining into expressions.

    Raises ``TooLarge`` beyond ``max_values``; use ``keyword_table_by_join`` then.
    """
    return small_values(stop_word_set(stop_words), "word", max_values)


def lexicon_regex(lexicon: DataFrame, max_values: int | None = None) -> str:
    """Segmentation pattern built from the all-Han entries of ``lexicon``.

    Raises ``TooLarge`` beyond ``max_values`` entries; use ``segment_by_join`` then.
    """
    han = lexicon.select("word").filter(F.col("word").rlike(ALL_HAN_PATTERN))
    return lexicon_pattern(small_values(han, "word", max_values))


def tokenize(text: Column, pattern: str | None = None) -> Column:
    """Tokens of ``text``: letter/digit runs, Han runs cut by ``pattern`` when given."""
    return word_tokens(text) if pattern is None else lexicon_tokens(text, pattern)


def keywords_of(text: Column, stops: list[str], pattern: str | None = None) -> Column:
    """Space-joined keywords of ``text`` ("" when none survive); NULL text gives NULL."""
    return F.array_join(keep_keywords(tokenize(text, pattern), stops), " ")


def tag_event_titles(events: DataFrame, stops: list[str], pattern: str | None = None) -> DataFrame:
    """Set ``event['title_kwds']`` from ``event['title']`` when the title is present.

    The new value replaces any old one; a missing or NULL title leaves the map alone.
    """
    title = F.col("event").getItem("title")
    kwds = keywords_of(title, stops, pattern)
    replaced = F.map_concat(
        F.map_filter(F.col("event"), lambda k, v: k != F.lit(TITLE_KWDS)),
        F.create_map(F.lit(TITLE_KWDS), kwds),
    )
    return events.withColumn("event", F.when(title.isNotNull(), replaced).otherwise(F.col("event")))


def title_keyword_table(events: DataFrame, stop_words: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-NULL title with its keywords."""
    titles = events.select(F.col("event").getItem("title").alias("title")).filter(F.col("title").isNotNull())
    words = candidate_words(titles.distinct(), stop_words, lexicon, "title", "title")
    return words.select("title", F.array_join("words", " ").alias("title_kwds"))


def tokens_of(texts: DataFrame, lexicon: DataFrame | None, key: str, text: str) -> DataFrame:
    """``key, tokens`` of every text; ``key`` tells the rows apart.

    A lexicon of any size gives the same tokens: one that is too large for an
    expression is joined instead.
    """
    try:
        pattern = None if lexicon is None else lexicon_regex(lexicon)
    except TooLarge:
        return segment_by_join(texts, lexicon, key, text)
    return texts.select(key, tokenize(F.col(text), pattern).alias("tokens"))


def candidate_words(
    texts: DataFrame, stop_words: DataFrame, lexicon: DataFrame | None, key: str, text: str
) -> DataFrame:
    """``key, words``: tokens longer than one code point that are no stop word, in order.

    ``key`` tells the rows apart.  Word lists of any size give the same words:
    those too large for an expression are joined instead.
    """
    tokens = tokens_of(texts, lexicon, key, text)
    try:
        return tokens.select(key, keep_keywords(F.col("tokens"), stop_list(stop_words)).alias("words"))
    except TooLarge:
        return _without_stop_words(tokens, stop_words, key)


def _without_stop_words(tokens: DataFrame, stop_words: DataFrame, key: str) -> DataFrame:
    """``candidate_words`` of a token table by an anti-join."""
    keyed = tokens.select(F.col(key).alias("_key"), "tokens")
    exploded = keyed.select("_key", F.posexplode("tokens").alias("pos", "token")).filter(F.char_length("token") > 1)
    kept = exploded.join(stop_word_set(stop_words).withColumnRenamed("word", "token"), "token", "left_anti")
    joined = kept.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_k"))
    words = F.coalesce(F.transform("_k", lambda x: x["token"]), F.array().cast("array<string>"))
    filled = F.when(F.col("tokens").isNotNull(), words)
    return keyed.join(joined, "_key", "left").select(F.col("_key").alias(key), filled.alias("words"))


def keyword_table_by_join(titles: DataFrame, stop_words: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """``title, title_kwds`` for each distinct non-NULL title, with joins instead of inlined lists."""
    distinct = titles.select("title").filter(F.col("title").isNotNull()).distinct()
    if lexicon is None:
        tokens = distinct.select("title", word_tokens(F.col("title")).alias("tokens"))
    else:
        tokens = segment_by_join(distinct, lexicon, "title", "title")
    words = _without_stop_words(tokens, stop_words, "title")
    return words.select("title", F.array_join("words", " ").alias("title_kwds"))


def tag_event_titles_from_table(events: DataFrame, table: DataFrame) -> DataFrame:
    """Set ``event['title_kwds']`` from a ``title, title_kwds`` table (see ``tag_event_titles``)."""
    lookup = table.select(F.col("title").alias("_title"), F.col("title_kwds").alias("_kwds"))
    title = F.col("event").getItem("title")
    # Events without a title match nothing: keys of their own keep them from meeting in one task.
    wanted = F.coalesce(title, F.concat(F.lit("\x00"), F.xxhash64("cookieid", "commit_time").cast("string")))
    joined = events.withColumn("_wanted", wanted).join(lookup, F.col("_wanted") == F.col("_title"), "left")
    replaced = F.map_concat(
        F.map_filter(F.col("event"), lambda k, v: k != F.lit(TITLE_KWDS)),
        F.create_map(F.lit(TITLE_KWDS), F.col("_kwds")),
    )
    return joined.withColumn("event", F.when(title.isNotNull(), replaced).otherwise(F.col("event"))).drop(
        "_title", "_kwds", "_wanted"
    )


def split_keywords(kwds: Column) -> Column:
    """Keywords of a ``title_kwds`` value, split at single spaces."""
    return F.split(kwds, " ")
