"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling
that training never saw shares most of its vector with the word it disguises.  A document
is the mean of its words.  Embeddings and softmax are trained together in numpy on a
bounded, balanced sample of labelled documents; scoring then runs over every whole text.

Empty and null texts get the score of the softmax's bias alone.  Without labels of both
classes, every score is the share of toxic labels in the sample (0 if there are none).
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import map_texts

#: Labelled documents of each class to train on.
SAMPLE_PER_CLASS = 1000
BUCKETS = 1 << 16
DIMENSIONS = 4
GRAM_LENGTHS = (3, 4, 5, 6)
#: Standard errors by which the classes' shares of documents with an n-gram must differ for
#: the n-gram to be trained; others would only memorise the sample.
LEAST_DIFFERENCE = 4.5
#: A mean over hundreds of words is small; this brings it to the scale of one.
SCALE = 30.0
#: Word scores that a task's process keeps before it starts anew.
CACHED_WORDS = 1_000_000

_MARKS = re.compile(r"[\W_]+")


def grams_of(word: str) -> set[str]:
    """A word's character n-grams and itself; letters and digits count, case does not."""
    framed = f"<{_MARKS.sub('', word.lower())}>"
    if len(framed) == 2:
        return set()
    return {framed, *(framed[i : i + n] for n in GRAM_LENGTHS for i in range(len(framed) - n + 1))}


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "replace")) % BUCKETS


class Bags:
    """Sparse rows of (column, weight) that can be multiplied from either side."""

    def __init__(self, rows: list[list[int]], weights: list[list[float]], width: int) -> None:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        row = np.repeat(np.arange(len(rows)), sizes)
        column = np.fromiter((c for r in rows for c in r), np.int64, sizes.sum())
        weight = np.fromiter((w for r in weights for w in r), np.float32, sizes.sum())[:, None]
        self.forward = (len(rows), row, column, weight)
        order = np.argsort(column, kind="stable")
        self.backward = (width, column[order], row[order], weight[order])

    @staticmethod
    def multiply(side: tuple, values: np.ndarray) -> np.ndarray:
        height, row, column, weight = side
        out = np.zeros((height, values.shape[1]), np.float32)
        if len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            out[row[first]] = np.add.reduceat(values[column] * weight, first, axis=0)
        return out


class Model(dict):
    """What training leaves: one number for each telling n-gram, and a bias.

    As a dictionary it holds the scores of the words met so far.
    """

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        grams, known = grams_of(word), self.weights
        score = self[word] = sum(known[g] for g in grams if g in known) / max(1, len(grams))
        return score

    def score(self, text: str) -> float:
        """The probability of the toxic class."""
        words = text.lower().split()
        mean = sum(map(self.__getitem__, words)) / max(1, len(words))
        return float(1 / (1 + np.exp(-np.clip(self.bias + SCALE * mean, -500, 500))))

    def __reduce__(self) -> tuple:
        return Model, (self.weights, self.bias)


def telling_buckets(documents: Iterator[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Whether each bucket is clearly more common among documents of one class."""
    counts = np.zeros((2, BUCKETS))
    for found, side in zip(documents, toxic.astype(int).tolist(), strict=True):
        counts[side, found] += 1
    (clean, bad), n_bad = counts, toxic.sum()
    n_clean = len(toxic) - n_bad
    share = (clean + bad + 1) / (n_clean + n_bad + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_bad))
    return np.abs(bad / n_bad - clean / n_clean) > LEAST_DIFFERENCE * error


def train(texts: list[str], toxic: list[int], steps: int = 60, rate: float = 0.1, decay: float = 1e-3, seed: int = 0) -> Model:
    """Adam over all documents at once, through the embeddings and the softmax."""
    y = np.asarray(toxic, np.float32)
    if len(y) == 0 or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0, 1e-9, 1 - 1e-9))
        return Model({}, float(np.log(share / (1 - share))))
    split = [text.lower().split() for text in texts]
    grams = {word: array("H", map(bucket, sorted(grams_of(word)))) for word in {w for words in split for w in words}}
    telling = telling_buckets((np.unique(np.concatenate([array("H"), *(grams[w] for w in set(words))]).astype(int)) for words in split), y)
    kept = {word: k for word, found in grams.items() if (k := [g for g in found if telling[g]])}
    numbers = {word: i for i, word in enumerate(sorted(kept))}
    counts = [Counter(numbers[w] for w in words if w in numbers) for words in split]
    documents = Bags([list(c) for c in counts], [[SCALE * n / len(words) for n in c.values()] for c, words in zip(counts, split, strict=True)], len(numbers))
    words = Bags([kept[w] for w in numbers], [[1 / len(grams[w])] * len(kept[w]) for w in numbers], BUCKETS)
    random = np.random.default_rng(seed)
    values = {
        "embeddings": random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32) * telling[:, None],
        "softmax": random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
        "bias": np.zeros(2, np.float32),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    target = np.stack([1 - y, y], axis=1)
    share = target / target.sum(axis=0) / 2  # both classes weigh the same
    for step in range(1, steps + 1):
        hidden = Bags.multiply(documents.forward, Bags.multiply(words.forward, values["embeddings"]))
        logits = hidden @ values["softmax"] + values["bias"]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (logits / logits.sum(axis=1, keepdims=True) - target) * share.sum(axis=1, keepdims=True)
        back = Bags.multiply(words.backward, Bags.multiply(documents.backward, error @ values["softmax"].T))
        slopes = {"embeddings": back, "softmax": hidden.T @ error, "bias": error.sum(axis=0)}
        for name, value in values.items():
            slope = slopes[name]
            first, second = moments[name]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            value -= rate * (first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) + decay * value)
    towards = values["softmax"][:, 1] - values["softmax"][:, 0]
    weights = values["embeddings"] @ towards
    learned = {g: float(weights[bucket(g)]) for word in kept for g in grams_of(word) if telling[bucket(g)]}
    return Model(learned, float(values["bias"][1] - values["bias"][0]))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Trains on the labelled documents whose keys hash lowest, ``per_class`` of each class.

    The sample's keys are chosen from the labels alone, so documents are read once and
    never shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    order = F.xxhash64(F.col("key").cast("string"))
    picked = known.where("label = 1").orderBy(order, "key").limit(per_class).union(known.where("label = 0").orderBy(order, "key").limit(per_class))
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), "key")
    rows = rows.select("text", "label", "key").toPandas().sort_values(["key", "label", "text"])
    return train(rows["text"].tolist(), rows["label"].tolist())


def score(documents: DataFrame, model: Model, kept: dict[str, str], text: str = "text") -> DataFrame:
    """The kept columns with ``score``, the probability that the text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        return {"score": pa.array([shared.value.score(t or "") for t in texts], pa.float64())}

    return map_texts(documents, kept, text, "score double", work)


def keep_clean(documents: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows that score below the limit, with the columns they came with."""
    names = {f"__{i}": c for i, c in enumerate(documents.columns)}
    clean = score(documents, model, names, text).where(F.col("score") < limit)
    return clean.select(*(F.col(n).alias(c) for n, c in names.items()))
