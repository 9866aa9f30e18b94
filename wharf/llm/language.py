"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams (lengths 1 to 3, words padded
with a blank), learned from all labelled texts.  A document's own most frequent n-grams
are compared with each profile: every n-gram costs the difference of its two ranks, or the
full length of a profile if the language lacks it.  The nearest profile wins.

A text without a letter, or null, is ``und`` with score 0, and so is every text when no
profile was learned.  Equal counts rank by code point, equal distances by language name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm import scan
from wharf.llm.batches import map_texts, portions

PROFILE_LENGTH = 300
#: Distinct n-grams of a language that a task holds before it passes their counts on.
HELD_GRAMS = 500_000

_BREAK = 1  # stands for everything that is not a letter


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as packed code points, and where each text's grams end."""
    points, stops = scan.joined([t.lower() for t in texts])
    letters = scan.code_point_classes()[points] == scan.LETTER
    c = np.where(letters, points, _BREAK).astype(np.int64)
    before, after = np.append(_BREAK, c[:-1]), np.append(c[1:], _BREAK)
    at = np.flatnonzero(letters)
    c, before, after = c[at], before[at], after[at]
    found = np.stack([c, before << 21 | c, (before << 21 | c) << 21 | after], axis=1).reshape(-1)
    return found, np.searchsorted(at, stops) * 3


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums counts by key."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def learn_profiles(documents: DataFrame, lang: str = "lang", text: str = "text", length: int = PROFILE_LENGTH) -> DataFrame:
    """Columns: ``lang``, ``gram``, ``rank`` (from 0), ``length`` rows a language at most.

    Every text with a language counts.  Tasks send one count per language and n-gram, so
    a language that most documents share costs no more than another.
    """
    chosen = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))

    def rows(name: str, total: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(total[0]), pa.string()), "gram": total[0], "n": total[1]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in portions(batch, "text"):
                by_lang: dict[str, list[str]] = {}
                for name, value in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    by_lang.setdefault(name, []).append(value)
                for name, texts in by_lang.items():
                    new = np.unique(grams(texts)[0], return_counts=True)
                    if name in held:
                        new = counted(*map(np.concatenate, zip(held[name], new, strict=True)))
                    held[name] = new
                    if len(new[0]) > HELD_GRAMS:
                        yield rows(name, held.pop(name))
        for name, total in held.items():
            yield rows(name, total)

    totals = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < length).select("lang", "gram", "rank")


class Profiles:
    """Ranks of every known n-gram in each language."""

    def __init__(self, rows: list[tuple[str, int, int]], length: int = PROFILE_LENGTH) -> None:
        self.length = length
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.array(sorted({gram for _, gram, _ in rows}), np.int64)
        self.ranks = np.full((len(self.grams), len(self.languages)), -1, np.int32)
        place = {lang: i for i, lang in enumerate(self.languages)}
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), place[lang]] = rank

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text, and its nearness from 0 to 1."""
        found, ends = grams(texts)
        tops, sizes = [], np.zeros(len(texts), np.int64)
        for i, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
            if start < end:
                keys, counts = np.unique(found[start:end], return_counts=True)
                tops.append(keys[np.argsort(-counts, kind="stable")[: self.length]])
                sizes[i] = len(tops[-1])
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        if tops and self.languages:
            keys, some = np.concatenate(tops), np.flatnonzero(sizes)
            starts = np.cumsum(sizes[some]) - sizes[some]
            own = np.arange(len(keys)) - np.repeat(starts, sizes[some])
            at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
            ranks = np.where((self.grams[at] == keys)[:, None], self.ranks[at], -1)
            costs = np.where(ranks < 0, self.length, np.abs(ranks - own[:, None]))
            distances = np.add.reduceat(costs, starts, axis=0) / (self.length * sizes[some])[:, None]
            for i, best, cost in zip(some.tolist(), distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist(), strict=True):
                names[i], scores[i] = self.languages[best], 1 - cost
        return names, scores


def identify(documents: DataFrame, profiles: DataFrame, kept: tuple[str, ...] = ("doc_id",), text: str = "text", length: int = PROFILE_LENGTH) -> DataFrame:
    """The kept columns with ``lang_pred`` and ``score``.

    The profiles come to the driver: ``length`` rows for each language.
    """
    known = documents.sparkSession.sparkContext.broadcast(Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()], length))

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        names, scores = known.value.predict([t or "" for t in texts])
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)}

    return map_texts(documents, {c: c for c in kept}, text, "lang_pred string, score double", work)
