"""TextRank on one document at a time, for use inside Spark tasks.

Plain NumPy over one document's words or sentences; Spark supplies the
documents in Arrow batches (``mapInPandas``) and keeps them where they were
read.  The module only needs NumPy and pandas on the executors: it is
registered with cloudpickle to travel by value.

Words: nodes are distinct candidate words, linked (once) when they occur at
most ``WINDOW`` candidate positions apart.  Sentences: weights are
|W(a) & W(b)| / (ln|W(a)| + ln|W(b)|).  Both run ``ROUNDS`` synchronous rounds
of S = (1 - d) + d * (weighted inflow) with damping d = 0.85 (Mihalcea and
Tarau, "TextRank: Bringing Order into Texts", EMNLP 2004).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

DAMPING = 0.85
ROUNDS = 50
WINDOW = 4
# Scores are compared after rounding so that exact ties survive float summation order.
_TIE_DIGITS = 9


def rank_words(words: list[str], k: int) -> list[tuple[int, str, float]]:
    """TextRank over co-occurrence of ``words`` (candidates in order); best ``k`` as (rank, word, score)."""
    if not words:
        return []
    vocab, ids = np.unique(np.asarray(words, dtype=object), return_inverse=True)
    n = len(vocab)
    pairs = set()
    for gap in range(1, WINDOW + 1):
        a, b = ids[:-gap], ids[gap:]
        for x, y in zip(a.tolist(), b.tolist()):
            if x != y:
                pairs.add((x, y) if x < y else (y, x))
    score = np.ones(n)
    if pairs:
        edges = np.array(sorted(pairs))
        src = np.concatenate([edges[:, 0], edges[:, 1]])
        dst = np.concatenate([edges[:, 1], edges[:, 0]])
        degree = np.bincount(src, minlength=n).astype(float)
    for _ in range(ROUNDS):
        if pairs:
            flow = np.bincount(dst, weights=score[src] / degree[src], minlength=n)
        else:
            flow = np.zeros(n)
        score = (1 - DAMPING) + DAMPING * flow
    order = sorted(range(n), key=lambda i: (-round(score[i], _TIE_DIGITS), vocab[i]))
    return [(r + 1, str(vocab[i]), float(score[i])) for r, i in enumerate(order[:k])]


def rank_sentences(word_sets: list[list[str]], k: int) -> list[tuple[int, int, float]]:
    """TextRank over sentence overlap; best ``k`` as (rank, position, score).

    sim(a, b) = |W(a) & W(b)| / (ln|W(a)| + ln|W(b)|), 0 when the overlap is
    empty or the denominator is not positive.  The overlap sum is factored by
    word and by sentence size, so no sentence pair is ever materialised:
    per round the cost is (words in the document) x (distinct sentence sizes).
    """
    n = len(word_sets)
    if n == 0:
        return []
    sets = [sorted(set(ws)) for ws in word_sets]
    vocab = {w: i for i, w in enumerate(sorted({w for ws in sets for w in ws}))}
    sizes = np.array([len(ws) for ws in sets], dtype=float)
    inc_s = np.array([i for i, ws in enumerate(sets) for _ in ws], dtype=np.int64)
    inc_w = np.array([vocab[w] for ws in sets for w in ws], dtype=np.int64)
    score = np.ones(n)
    if len(inc_s) == 0:
        score = np.full(n, 1 - DAMPING) if ROUNDS else score
        order = sorted(range(n), key=lambda i: (-round(score[i], _TIE_DIGITS), i))
        return [(r + 1, i, float(score[i])) for r, i in enumerate(order[:k])]
    classes, cls = np.unique(sizes, return_inverse=True)
    with np.errstate(divide="ignore"):
        log_size = np.where(sizes > 0, np.log(np.maximum(sizes, 1)), -np.inf)
        log_class = np.where(classes > 0, np.log(np.maximum(classes, 1)), -np.inf)
    denom = log_size[:, None] + log_class[None, :]
    factor = np.where(denom > 0, 1.0 / np.where(denom > 0, denom, 1.0), 0.0)  # (sentences, classes)
    n_words = len(vocab)
    rows = np.arange(len(inc_s))

    def overlap_sum(x: np.ndarray) -> np.ndarray:
        # sum over j != i of |W_i & W_j| * factor(i, j) * x_j.  Sentence i's own share is
        # removed per (word, size class), where it is exactly zero when no other sentence
        # holds the word, so unrelated sentences never gain a spurious rounding-error link.
        a = np.zeros((n_words, len(classes)))
        np.add.at(a, (inc_w, cls[inc_s]), x[inc_s])
        others = a[inc_w]
        others[rows, cls[inc_s]] -= x[inc_s]
        per_incidence = np.einsum("ij,ij->i", others, factor[inc_s])
        return np.bincount(inc_s, weights=per_incidence, minlength=n)

    out_weight = overlap_sum(np.ones(n))
    active = out_weight > 0
    for _ in range(ROUNDS):
        x = np.where(active, score / np.where(active, out_weight, 1.0), 0.0)
        score = (1 - DAMPING) + DAMPING * overlap_sum(x)
    order = sorted(range(n), key=lambda i: (-round(score[i], _TIE_DIGITS), i))
    return [(r + 1, i, float(score[i])) for r, i in enumerate(order[:k])]


def keyword_batches(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``mapInPandas`` function: (doc_id, words) batches to top-``k`` word rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for doc_id, words in zip(pdf["doc_id"], pdf["words"]):
                for rank, word, score in rank_words(list(words) if words is not None else [], k):
                    out.append((doc_id, rank, word, score))
            yield pd.DataFrame(out, columns=["doc_id", "rank", "word", "score"]).astype(
                {"doc_id": "int64", "rank": "int32"}
            )

    return run


def summary_batches(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``mapInPandas`` function: (doc_id, sentences, word_sets) batches to top-``k`` sentence rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for doc_id, sents, word_sets in zip(pdf["doc_id"], pdf["sentences"], pdf["word_sets"]):
                if sents is None or len(sents) == 0:
                    continue
                sets = [list(ws) if ws is not None else [] for ws in word_sets]
                for rank, pos, score in rank_sentences(sets, k):
                    out.append((doc_id, rank, pos, sents[pos], score))
            yield pd.DataFrame(out, columns=["doc_id", "rank", "position", "sentence", "score"]).astype(
                {"doc_id": "int64", "rank": "int32", "position": "int32"}
            )

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
