"""Article text: word tokens, sentences, word counts and TextRank rankings.

Tokens and sentences are regular-expression work inside the JVM.  TextRank
needs 50 synchronous update rounds over a per-document graph; documents are
independent, one row each, so Spark keeps them where they were read and a
small NumPy helper iterates each document's graph inside the task
(``mapInPandas``, Arrow batches).  Nothing is shuffled and no document is
ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import textrank
from wharf.operators.keywords import candidate_words, tokens_of

SENTENCE_MARKS = "。！？.!?"
_SENTENCE = f"[^{SENTENCE_MARKS}]*[{SENTENCE_MARKS}]|[^{SENTENCE_MARKS}]+"
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def word_tokens(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per token of each body: ``doc_id, position, token`` (position from 0)."""
    tokens = tokens_of(articles, lexicon, "doc_id", "body")
    return tokens.select("doc_id", F.posexplode("tokens").alias("position", "token")).select(
        "doc_id", F.col("position").cast("int"), "token"
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each distinct token."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


WORD_COUNT_SQL = """
SELECT token AS word, COUNT(*) AS occurrences
FROM {view}
GROUP BY token
"""


def word_counts_sql(spark: SparkSession, tokens: DataFrame, view: str = "document_tokens") -> DataFrame:
    """The same word count, through a session view and Spark SQL."""
    tokens.createOrReplaceTempView(view)
    return spark.sql(WORD_COUNT_SQL.format(view=view))


def sentence_array(body: Column) -> Column:
    """Sentences of ``body``: each ends after a mark (kept), trimmed, empty ones dropped."""
    raw = F.regexp_extract_all(body, F.lit(_SENTENCE), 0)
    trimmed = F.transform(raw, lambda s: F.regexp_replace(s, _EDGE_SPACE, ""))
    return F.filter(trimmed, lambda s: s != "")


def sentences(articles: DataFrame) -> DataFrame:
    """One row per sentence: ``doc_id, position, sentence``."""
    return articles.select("doc_id", F.posexplode(sentence_array(F.col("body"))).alias("position", "sentence")).select(
        "doc_id", F.col("position").cast("int"), "sentence"
    )


def keyword_ranks(docs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` words per document; ``docs`` has ``doc_id`` and ``words`` (candidate array)."""
    schema = "doc_id bigint, rank int, word string, score double"
    return docs.select("doc_id", "words").mapInPandas(textrank.keyword_batches(k), schema)


def summary_ranks(docs: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` sentences per document.

    ``docs`` has ``doc_id``, ``sentences`` (array) and ``word_sets`` (array of
    candidate-word arrays, one per sentence).
    """
    schema = "doc_id bigint, rank int, position int, sentence string, score double"
    return docs.select("doc_id", "sentences", "word_sets").mapInPandas(textrank.summary_batches(k), schema)


def keyword_input(articles: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per article, ``doc_id`` and its candidate words in order, for ``keyword_ranks``."""
    return candidate_words(articles, stop_words, lexicon, "doc_id", "body")


def summary_input(articles: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per article, its sentences and each sentence's distinct candidate words, for ``summary_ranks``.

    Sentences are rows while their words are found, so word lists of any size work.
    """
    rows = articles.select("doc_id", F.posexplode(sentence_array(F.col("body"))).alias("position", "sentence"))
    keyed = rows.select(F.struct("doc_id", "position", "sentence").alias("key"), "sentence")
    words = candidate_words(keyed, stop_words, lexicon, "key", "sentence")
    found = F.struct("key.position", "key.sentence", F.array_distinct("words").alias("words"))
    ordered = words.groupBy("key.doc_id").agg(F.array_sort(F.collect_list(found)).alias("s"))
    return ordered.select(
        "doc_id",
        F.transform("s", lambda x: x["sentence"]).alias("sentences"),
        F.transform("s", lambda x: x["words"]).alias("word_sets"),
    )
