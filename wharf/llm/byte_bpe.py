"""Byte-level BPE encoding and decoding.

A transducer over code-point classes finds the boundaries between pieces (words with
their leading space, numbers, punctuation, white space, contractions), for all texts of a
portion in one scan and without regular expressions.  Each piece is merged by rank once
and then served from a cache.  The end offset of every token is kept, so decoding places
the tokens' bytes directly.

A null text counts as empty and gives no tokens.  Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharf.llm import scan
from wharf.llm.batches import list_array, map_texts, shared_bytes

#: Pieces kept by the cache of a task's process before it starts anew.
CACHED_PIECES = 300_000

# States: a piece has ended, or goes on as a run of one class; after a space that joins
# what follows; one or two letters of a contraction to come.
_ENDED, _LETTERS, _NUMBERS, _OTHERS, _BLANKS, _JOINED, _ONE_MORE, _TWO_MORE = range(8)


@functools.cache
def piece_transducer() -> scan.Transducer:
    """Marks the symbols at which a new piece starts."""
    moves, marks = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    runs = {scan.LETTER: _LETTERS, scan.NUMBER: _NUMBERS, scan.OTHER: _OTHERS}
    runs |= {scan.SPACE: _BLANKS, scan.BLANK: _BLANKS}
    for symbol, state in runs.items():
        moves[:, symbol] = state
        marks[state, symbol] = False
        marks[_JOINED, symbol] = False
    moves[:, scan.LAST_SPACE] = _JOINED
    moves[:, scan.END] = _ENDED
    for symbol, state in ((scan.SHORT_ENDING, _ONE_MORE), (scan.LONG_ENDING, _TWO_MORE)):
        moves[:, symbol] = state
        for run in (_OTHERS, _JOINED):  # there, an apostrophe belongs to the punctuation
            moves[run, symbol], marks[run, symbol] = _OTHERS, False
    moves[_TWO_MORE, scan.LETTER], moves[_ONE_MORE, scan.LETTER] = _ONE_MORE, _ENDED
    marks[[_TWO_MORE, _ONE_MORE], scan.LETTER] = False
    return scan.Transducer(moves, marks)


def piece_starts(points: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Positions at which pieces start; every stop counts as a piece of its own."""
    classes = scan.code_point_classes()[points]
    classes[stops] = scan.END
    blank = (classes == scan.SPACE) | (classes == scan.BLANK)
    # The last blank before a word leaves its run: a space joins the word, others stand alone.
    last = blank & ~np.append(blank[1:] | (classes[1:] == scan.END), True)
    short, long = scan.endings(np.where(classes == scan.END, 0, points))
    alone = last & (classes == scan.BLANK)
    classes[last] = scan.LAST_SPACE
    classes[alone] = scan.END
    classes[short], classes[long] = scan.SHORT_ENDING, scan.LONG_ENDING
    return np.flatnonzero(piece_transducer().run(classes))


class Vocabulary(dict):
    """Token ids of pieces as little-endian 32-bit integers, merged when first asked for."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self.merge(piece), "<u4").tobytes()
        self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Merges neighbours, lowest rank first and leftmost among equals."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        ends = list(range(1, len(piece) + 1))  # by start of a part; 0 once it is merged away
        before = list(range(-1, len(piece) - 1))
        queue = [(ranks[pair], i, i + 2) for i in range(len(piece) - 1) if (pair := piece[i : i + 2]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
                if (rank := ranks.get(piece[start : ends[end]])) is not None:
                    heapq.heappush(queue, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[before[start] : end])) is not None:
                heapq.heappush(queue, (rank, before[start], end))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


@functools.lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode_texts(texts: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token ids, the byte offset in its text at which each token ends, and the
    number of tokens of each text."""
    points, stops = scan.joined(texts)
    starts = piece_starts(points, stops)
    widths = np.ones(len(points), np.uint8)
    for limit in (0x7F, 0x7FF, 0xFFFF):
        widths += points > limit
    offsets = np.append(0, np.cumsum(widths, dtype=np.int64))
    data = "\n".join([*texts, ""]).encode("utf-8")
    cuts = offsets[starts].tolist()
    pieces = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
    ends = np.searchsorted(starts, stops).tolist()
    found = [b"".join(map(vocab.__getitem__, pieces[a:b])) for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids = np.frombuffer(b"".join(found), "<u4").astype(np.int32)
    until = np.append(0, np.cumsum(vocab.lengths[ids]))
    first = np.cumsum(counts) - counts
    return ids, (until[1:] - np.repeat(until[first], counts)).astype(np.int32), counts


def encode(documents: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key, ``token_ids`` and ``token_ends`` (byte offsets in the UTF-8 text)."""
    ranks = shared_bytes(documents.sparkSession, rank_path)

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        ids, ends, counts = encode_texts([t or "" for t in texts], vocabulary(ranks.value))
        return {"token_ids": list_array(ids, counts), "token_ends": list_array(ends, counts)}

    return map_texts(documents, {key: key}, text, "token_ids array<int>, token_ends array<int>", work)


def decode(encoded: DataFrame, rank_path: str, key: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes of each row's tokens, to rows of :func:`encode`."""
    ranks = shared_bytes(encoded.sparkSession, rank_path)
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decode_lists(part.column("token_ids"), part.column("token_ends"), vocabulary(ranks.value))],
                    names=[*part.schema.names, "decoded"],
                )

    chosen = encoded.select(key, "token_ids", "token_ends")
    return chosen.mapInArrow(run, f"`{key}` {kind}, token_ids array<int>, token_ends array<int>, decoded binary")


def decode_lists(token_ids: pa.Array, token_ends: pa.Array, vocab: Vocabulary) -> pa.Array:
    """One binary value per list: each token's bytes up to its end offset."""
    ids = token_ids.flatten().to_numpy(zero_copy_only=False)
    ends = token_ends.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = token_ids.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.flatnonzero(counts)
    sizes = np.zeros(len(counts), np.int64)
    sizes[filled] = ends[np.cumsum(counts)[filled] - 1]
    begins = np.cumsum(sizes) - sizes
    lengths = vocab.lengths[ids]
    source = np.repeat(vocab.begins[ids] - (ends - lengths + np.repeat(begins, counts)), lengths)
    data = vocab.bytes[source + np.arange(len(source))]
    limits = np.append(begins, sizes.sum()).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(limits), pa.py_buffer(data)]).cast(pa.binary())
