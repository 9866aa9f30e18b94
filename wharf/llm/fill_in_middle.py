"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and written as one of

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
* ``plain``: as it is.

A token is a word with the blanks before it; blanks at the end are one too.  The cuts and the
form follow from a hash of the document's id alone, so a repeated run gives the same texts.

The boundaries of many texts are one set of offsets, kept as a roaring bitmap keeps them: each
range of 65,536 offsets is a sorted array, a bitmap or a list of runs, whichever is smallest,
and the ranges carry cumulative counts.  The n-th boundary is found by a search among those
counts and a selection inside one range.

Null and empty texts, and texts that hold a mark, stay plain.  Repeated rows give repeated
results; a null id is hashed as an empty one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import map_keyed_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of texts that are rearranged, and of those, percent with the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80

_RANGE = 1 << 16


class BoundarySet:
    """A set of offsets that returns its n-th member."""

    def __init__(self, members: np.ndarray):
        """``members``: a flag for each offset."""
        self.ranges = [self._packed(members[i : i + _RANGE]) for i in range(0, len(members), _RANGE)]
        self.before = np.concatenate([[0], np.cumsum([size for size, *_ in self.ranges])]).astype(np.int64)

    @staticmethod
    def _packed(members: np.ndarray) -> tuple:
        size = int(np.count_nonzero(members))
        edges = np.flatnonzero(np.diff(members.view(np.int8), prepend=0, append=0))
        if 2 * len(edges) < min(2 * size, _RANGE // 8):  # four bytes for a run, two for an offset
            starts, lengths = edges[::2], edges[1::2] - edges[::2]
            return size, "runs", starts.astype(np.uint16), np.cumsum(lengths) - lengths
        if 2 * size <= _RANGE // 8:
            return size, "array", np.flatnonzero(members).astype(np.uint16)
        bits = np.packbits(members)
        return size, "bitmap", bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with the given ranks, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        held = np.searchsorted(self.before, ranks, side="right") - 1
        for at in np.unique(held).tolist():
            here = held == at
            found[here] = at * _RANGE + self._select(self.ranges[at], ranks[here] - self.before[at])
        return found

    @staticmethod
    def _select(packed: tuple, ranks: np.ndarray) -> np.ndarray:
        _, kind, data, *more = packed
        if kind == "array":
            return data[ranks].astype(np.int64)
        if kind == "runs":
            run = np.searchsorted(more[0], ranks, side="right") - 1
            return data[run].astype(np.int64) + ranks - more[0][run]
        byte = np.searchsorted(more[0], ranks, side="right")
        inside = ranks - np.where(byte > 0, more[0][byte - 1], 0)
        bits = np.unpackbits(data[byte][:, None], axis=1)
        return byte * 8 + np.argmax(np.cumsum(bits, axis=1) > inside[:, None], axis=1)


def boundaries(encoded: list[bytes]) -> tuple[BoundarySet, np.ndarray, np.ndarray]:
    """Token ends of all texts, as byte offsets in the joined texts.

    Returns the set, the number of tokens of each text, and how many boundaries come before it.
    Each text has its start as a boundary too, so texts are set one byte apart.
    """
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    lengths = np.array([len(e) for e in encoded], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    members = np.zeros(len(data), bool)
    members[1:] = blank[1:] & ~blank[:-1]  # where a word has ended
    members[starts] = True
    members[starts + lengths] = True
    counts = np.append(0, np.cumsum(members))
    before = counts[starts]
    return BoundarySet(members), counts[starts + lengths + 1] - before - 1, before


def draws(key: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that belong to a document."""
    digest = hashlib.sha256(f"{SEED}:{'' if key is None else key}".encode()).hexdigest()
    return tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8))


def rearranged(keys: list, texts: list[str | None]) -> dict[str, pa.Array]:
    """Columns ``n, form, prefix_chars, middle_chars, output`` of the given texts."""
    encoded = [(t or "").encode("utf-8") for t in texts]
    ends, counts, before = boundaries(encoded)
    drawn = np.array([draws(k) for k in keys], np.int64).reshape(-1, 4)
    chosen = np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1) + before[:, None]
    cuts = ends.select(chosen.ravel()).reshape(-1, 2) - ends.select(before)[:, None]
    forms, chars, output = [], [], []
    for text, data, (first, second), (_, _, third, fourth) in zip(texts, encoded, cuts.tolist(), drawn.tolist(), strict=True):
        if not text or third % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            chars.append((None, None))
            output.append(text or "")
            continue
        prefix, middle, suffix = (part.decode("utf-8") for part in (data[:first], data[first:second], data[second:]))
        chars.append((len(prefix), len(middle)))
        if fourth % 100 < SUFFIX_FIRST:
            forms.append("spm")
            output.append(f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
        else:
            forms.append("psm")
            output.append(f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
    prefixes, middles = zip(*chars, strict=True) if chars else ((), ())
    return {
        "n": pa.array(counts, pa.int64()),
        "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(prefixes, pa.int64()),
        "middle_chars": pa.array(middles, pa.int64()),
        "output": pa.array(output, pa.string()),
    }


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key, ``n`` tokens, ``form``, ``prefix_chars, middle_chars`` (NULL if plain), ``output``."""
    return map_keyed_texts(documents, key, text, "n long, form string, prefix_chars long, middle_chars long, output string", rearranged)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
