"""Packing of tokenized documents into training sequences, few of them left unfilled.

Only lengths matter to a packing, and a length is a number up to the capacity.  So the
documents are counted by length, and the counts are packed: pieces above one third of the
capacity meet at most twice in a sequence and are matched greedily, the longest first with
the longest that still fits; shorter ones then go to the tightest gap, also longest first.
Equal lengths are placed in bulk.  The plan's size depends on the capacity, not on the
number of documents, and every piece finds its place in it by its rank among equals.

A null text counts as empty: its document holds the closing token alone.  Repeated rows
are packed each on its own.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wharf.llm.batches import portions, shared_bytes
from wharf.plans.workspace import materialize

#: Ids of words that a task's process keeps before it starts anew.
CACHED_WORDS = 1_000_000
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 1_000_000


class WordIds(dict):
    """Token ids of words between ASCII blanks, which no token of the vocabulary crosses."""

    def __init__(self, rules: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(rules)
        self.special = [t.content.encode("utf-8") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_case = self.tokenizer.encode("WORD").ids == self.tokenizer.encode("word").ids

    def encode(self, text: bytes) -> bytes:
        """All ids of a text.  If case does not matter, words share their lower-case ids,
        unless that would make a special string of one."""
        lower = text.lower() if self.any_case else text
        if any(lower.count(s) > text.count(s) for s in self.special):
            lower = text
        return b"".join(map(self.__getitem__, lower.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
        ids = self[word] = np.array(found, "<u4").tobytes()
        return ids


@functools.lru_cache(maxsize=2)
def word_ids(rules: bytes) -> WordIds:
    return WordIds(rules)


def tokenize(documents: DataFrame, rules_path: str, capacity: int = 4096, closing: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: the key, ``piece``, ``start``, ``length`` and
    ``token_ids`` (little-endian 32-bit integers).  ``closing`` ends every document."""
    rules = shared_bytes(documents.sparkSession, rules_path)
    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    end, width = np.array([closing], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(rules.value)
        for batch in batches:
            for part in portions(batch, "text"):
                rows, pieces, starts, ids = [], [], [], []
                for row, value in enumerate(part.column("text").to_pylist()):
                    tokens = known.encode((value or "").encode("utf-8")) + end
                    for piece, start in enumerate(range(0, len(tokens), width)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(tokens[start : start + width])
                yield pa.RecordBatch.from_pydict(
                    {
                        key: part.column("key").take(pa.array(rows, pa.int64())),
                        "piece": pa.array(pieces, pa.int32()),
                        "start": pa.array(starts, pa.int64()),
                        "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                        "token_ids": pa.array(ids, pa.binary()),
                    }
                )

    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, token_ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places all lengths: rows of (length, first rank, first sequence, pieces in each
    sequence, offset), where a row holds the ranks up to the next row of its length.

    A group of equally filled sequences is touched by few lengths, since each leaves a gap
    below half of what it was; this bounds the number of rows by the capacity.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, number)
    used = 0

    def place(length: int, first: int, number: int, each: int, offset: int) -> None:
        rows.append((length, ranks[length], first, each, offset))
        ranks[length] += number
        left[length] -= number

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        fitting = iter([n for n in large if n <= min(length, capacity - length)])
        while left[length]:
            partner = next((n for n in fitting if left[n] > (n == length)), None)
            if partner is None:
                number = left[length]
                place(length, used, number, 1, 0)
                gaps[capacity - length].append((used, number))
            else:
                number = left[length] // 2 if partner == length else min(left[length], left[partner])
                place(length, used, number, 1, 0)
                place(partner, used, number, 1, length)
                gaps[capacity - length - partner].append((used, number))
            used += number
    open_gaps = [g for g in range(capacity + 1) if gaps[g]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        heap = [g for g in open_gaps if g >= length]
        heapq.heapify(heap)
        while left[length]:
            if not heap:
                number = -(-left[length] // (capacity // length))
                gaps[capacity].append((used, number))
                used += number
                heap = [capacity]
            gap = heap[0]
            first, number = gaps[gap].pop()
            each = gap // length
            taken = min(number, -(-left[length] // each))
            pieces = min(taken * each, left[length])
            place(length, first, pieces, each, capacity - gap)
            if full := pieces // each:
                gaps[gap - each * length].append((first, full))
            if pieces % each:
                gaps[gap - pieces % each * length].append((first + full, 1))
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            if not gaps[gap]:
                heapq.heappop(heap)
        open_gaps = [g for g in range(1, capacity + 1) if gaps[g]]
    return sorted(rows)


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell rows apart; rows equal in them may trade places.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # A common length is ranked in several parts; the parts' sizes give each its first rank.
    parts = [max(1, -(-counts.get(n, 0) // RANKED_TOGETHER)) for n in range(capacity + 1)]
    first_part = np.array([0, *accumulate(parts)])
    part = F.lit(0).cast("long")
    if max(parts) > 1:
        several = F.create_map(*(F.lit(v) for n, p in enumerate(parts) if p > 1 for v in (n, p)))
        part = F.pmod(F.xxhash64(*order), F.coalesce(several[F.col("length").cast("int")], F.lit(1)))
    split = pieces.withColumn("__part", part)
    sizes = np.zeros(first_part[-1], np.int64)
    if max(parts) > 1:
        for r in split.groupBy("length", "__part").count().collect():
            sizes[first_part[r["length"]] + r["__part"]] = r["count"]
    before = np.cumsum(sizes) - sizes
    rows = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    keys = rows[:, 0] << 48 | rows[:, 1]
    shared = spark.sparkContext.broadcast((first_part, before, keys, rows))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length, part, rank):
        import pandas as pd

        first_part, before, keys, rows = shared.value
        length, rank = length.to_numpy(), rank.to_numpy().astype(np.int64) - 1
        rank = rank + before[first_part[length] + part.to_numpy()] - before[first_part[length]]
        found = rows[np.searchsorted(keys, length << 48 | rank, "right") - 1]
        nth = rank - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + nth // found[:, 3], "offset": found[:, 4] + nth % found[:, 3] * length})

    rank = F.row_number().over(Window.partitionBy("length", "__part").orderBy(*order))
    ranked = split.withColumn("__rank", rank).withColumn("__place", placed("length", "__part", "__rank"))
    return ranked.select(*pieces.columns, "__place.sequence_id", "__place.offset")
