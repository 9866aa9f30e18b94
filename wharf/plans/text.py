"""Article text queries: tokens, sentences, word counts and TextRank rankings.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import documents
from wharf.sources import tables as T


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_spread(spark, tables_dir, T.ARTICLES).select("doc_id", "body")


def _word_lists(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.read_table(spark, tables_dir, T.LEXICON_WORDS), T.read_table(spark, tables_dir, T.STOP_WORDS)


def document_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every article body with positions, Han runs segmented by the lexicon."""
    return documents.word_tokens(_articles(spark, tables_dir), T.read_table(spark, tables_dir, T.LEXICON_WORDS))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token across all article bodies."""
    return documents.word_counts(document_word_tokens(spark, tables_dir))


def word_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count written as SQL over a session view of the tokens."""
    return documents.word_counts_sql(spark, document_word_tokens(spark, tables_dir))


def document_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every article body with positions."""
    return documents.sentences(_articles(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each article's ``k`` most central words by TextRank over word co-occurrence."""
    docs = documents.keyword_input(_articles(spark, tables_dir), *_word_lists(spark, tables_dir))
    return documents.keyword_ranks(docs, k)


def document_summary(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each article's ``k`` most central sentences by TextRank over sentence similarity."""
    docs = documents.summary_input(_articles(spark, tables_dir), *_word_lists(spark, tables_dir))
    return documents.summary_ranks(docs, k)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Forward maximum matching as a leftmost-first alternation: lexicon entries
# longest first, then one Han character, then a run of non-Han letters/digits.
_FMM_PATTERN_SQL = (
    "(SELECT '(?:' || COALESCE(string_agg(word, '|' ORDER BY length(word) DESC, word) || '|', '') "
    "|| '[^\\P{L}\\P{Han}]|(?:[^\\P{L}\\p{Han}]|\\p{Nd})+)' "
    "FROM (SELECT DISTINCT word FROM lexicon_words WHERE regexp_full_match(word, '[^\\P{L}\\P{Han}]+') AND length(word) > 1))"
)

DOCUMENT_WORD_TOKENS_SQL = f"""
SELECT doc_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT doc_id, regexp_extract_all(body, {_FMM_PATTERN_SQL}) AS t FROM articles WHERE body IS NOT NULL)
"""

WORD_COUNT_REFERENCE_SQL = f"""
SELECT token AS word, COUNT(*) AS occurrences FROM ({DOCUMENT_WORD_TOKENS_SQL}) GROUP BY token
"""

DOCUMENT_SENTENCES_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS position, unnest(s) AS sentence
FROM (
  SELECT doc_id, list_filter(list_transform(regexp_extract_all(body, '[^。！？.!?]*[。！？.!?]|[^。！？.!?]+'),
           lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g')), lambda x: x <> '') AS s
  FROM articles WHERE body IS NOT NULL
)
"""
