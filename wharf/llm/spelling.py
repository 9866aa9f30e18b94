"""Groups spelling variants: frequent words and the rarer ones that differ by one character.

Words are runs of Latin letters.  To find all pairs that differ by one inserted, deleted or
replaced character without comparing all words, each word is cut into pairs of adjacent letters
(bigrams), ordered from rare to frequent over the whole vocabulary:

* its prefix is its three rarest bigrams (and those as rare as the third);
* its pivots are two of them that do not overlap, chosen by dynamic programming so that few
  other words share them.

One edit touches at most one pivot.  Of two near words, the one whose prefix ends earlier in the
order therefore has a pivot in the other's prefix, moved by one place at most.  Pivots are looked
up among prefixes under bigram, place, word length and the side of the bigram without the edit, so
few words meet that are not near; candidates are then verified.

A word's form is its most frequent near word if that is much more frequent.  Forms of forms lead
to a root.

Null texts hold no words.  A repeated row counts again.  Texts without an id lose no letters when
misspellings are planted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.line_dedup import ascii_lower
from wharf.plans.workspace import materialize

LETTERS = "A-Za-z\\u00C0-\\u00FF"
LEAST_CHARS = 6
LEAST_COUNT = 5
#: How much more frequent a word's form must be.
TIMES = 5
#: One of so many words in a document gets a letter taken out.
PLANTED = 199
#: Bigrams in a prefix: one more than an edit of one character can touch.
PREFIX_GRAMS = 3

_BIGRAMS = 1 << 16  # all letters lie below U+0100


def words_of(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """``id, word``: every run of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.col(f"`{text}`")), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return documents.select(F.col(f"`{key}`").alias("id"), F.explode(runs).alias("word"))


def with_planted_errors(words: DataFrame, one_in: int = PLANTED) -> DataFrame:
    """``word``, from some of which a letter is missing; document and word decide which."""
    drawn = words.withColumn("h", F.crc32(F.concat(F.col("id").cast("string"), F.lit(":"), "word").cast("binary")))
    at = (F.col("h") % F.char_length("word")).cast("int")
    shorter = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
    return drawn.select(F.when(F.col("h") % one_in == 0, shorter).otherwise(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    counted = words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def bigram_ranks(vocab: DataFrame) -> np.ndarray:
    """How many words hold each bigram; there are few bigrams, however many words there are."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    counts = vocab.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    ranks = np.zeros(_BIGRAMS, np.int64)
    for gram, count in counts.collect():
        ranks[int.from_bytes(gram.encode("latin-1"))] = count
    order = np.argsort(ranks, kind="stable")  # no two bigrams tie
    ranks[order] = np.arange(_BIGRAMS)
    return ranks


def chosen_grams(codes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length, as rows of letters: bigrams, which are in the prefix, and both pivots."""
    grams = codes[:, :-1].astype(np.int64) * 256 + codes[:, 1:]
    order = ranks[grams]
    last = np.partition(order, PREFIX_GRAMS - 1, axis=1)[:, PREFIX_GRAMS - 1 :][:, :1]
    prefix = order <= last
    cost = np.where(prefix, order, 4 * _BIGRAMS)
    # The cheapest first pivot up to each place, and with it the cheapest pair.
    rows = np.arange(len(codes))
    least = np.minimum.accumulate(cost, axis=1)
    second = np.argmin(cost[:, 2:] + least[:, :-2], axis=1) + 2
    open_to_first = np.where(np.arange(cost.shape[1]) <= (second - 2)[:, None], cost, 8 * _BIGRAMS)
    first = np.argmin(open_to_first, axis=1)
    assert prefix[rows, first].all() and prefix[rows, second].all()
    return grams, prefix, np.stack([first, second], axis=1)


def gram_places(vocab: DataFrame) -> DataFrame:
    """``word, n, gram, at, pivot`` for every prefix bigram of every word."""
    ranks = vocab.sparkSession.sparkContext.broadcast(bigram_ranks(vocab))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            lengths = np.array([len(e) for e in encoded], np.int64)
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                codes = np.frombuffer(b"".join(encoded[i] for i in same.tolist()), np.uint8).reshape(-1, length)
                grams, prefix, pivots = chosen_grams(codes, ranks.value)
                row, at = np.nonzero(prefix)
                taken = batch.take(pa.array(same[row]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": taken.column("word"),
                        "n": taken.column("n"),
                        "gram": pa.array(grams[row, at].astype(np.int32)),
                        "at": pa.array(at.astype(np.int32)),
                        "pivot": pa.array((pivots[row] == at[:, None]).any(axis=1)),
                    }
                )

    return vocab.select("word", "n").mapInArrow(place, "word string, n long, gram int, at int, pivot boolean")


def near_pairs(vocab: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of words that differ by one character, once, with ``a < b``."""
    places = materialize(gram_places(vocab), "grams")
    length = F.char_length("word")
    # The edit lies on one side of the bigram; up to and with it, or from it on, the words are equal.
    sides = {"front": F.substr("word", F.lit(1), F.col("at") + 2), "back": F.substr("word", F.col("at") + 1)}

    def keys(changes: list[tuple[int, str]]) -> Column:
        """One key for each change of length and side that stays equal; the side's own length fixes the place."""
        return F.explode(F.array(*(F.xxhash64(F.lit(side), sides[side], length + grown) for grown, side in changes))).alias("key")

    indexed = places.select(F.col("word").alias("other"), F.col("n").alias("other_n"), keys([(0, "front"), (0, "back")]))
    sought = places.where("pivot").select("word", "n", keys([(grown, side) for grown in (-1, 0, 1) for side in sides]))
    near = sought.join(indexed, "key").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    first = F.col("word") < F.col("other")

    def either(one: str, two: str) -> Column:
        return F.when(first, F.col(one)).otherwise(F.col(two))

    return near.select(either("word", "other").alias("a"), either("n", "other_n").alias("a_n"), either("other", "word").alias("b"), either("other_n", "n").alias("b_n")).distinct()


def variants(vocab: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, n, form, form_n, root, n_near`` for every word of a vocabulary ``word, n``."""
    vocab = materialize(vocab, "words")
    pairs = materialize(near_pairs(vocab), "near-words")
    both = pairs.unionAll(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "other", "other_n")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    found = both.groupBy("word").agg(F.max("n").alias("own_n"), F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= times * F.col("own_n")
    formed = materialize(found.select("word", "n_near", F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    rooted = roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return vocab.join(formed, "word", "left").join(rooted, "word", "left").select(
        "word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    )


def roots(forms: DataFrame) -> DataFrame:
    """Follows ``root`` from word to word until the last; each pass doubles the steps taken.

    Counts grow with every step, so there are no circles and few passes.
    """
    while True:
        step = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(forms.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms
