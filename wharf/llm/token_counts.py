"""Token counts of texts from a compiled finite-state tokenizer.

Two deterministic transducers replace the tokenizer.  The first reads classes of code
points and marks where words start; its state maps compose, so a parallel prefix scan runs
it over all texts of a portion at once.  The second reads a word's bytes, and each of its
transitions carries the number of tokens that it adds (which can be negative, when a merge
joins earlier tokens).  Its states are compiled when a text first reaches them, and all
words of a portion advance through its table together.

The rules come from the tokenizer's JSON file: a byte-level BPE whose last byte in a word
carries the end-of-word suffix, over lower-case NFC text.  Special strings inside a text
count as one token.  A null text counts as empty: no bytes and no tokens.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharf.llm import scan
from wharf.llm.batches import map_texts, shared_bytes

#: States of the word transducer before its table is compiled anew, which bounds memory.
COMPILED_STATES = 180_000

#: Letters of Unicode 16, first and last of each range: the tokenizer knows them, Python 3.13 does not.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
#: Digits of Unicode 16, likewise.
NEW_DIGITS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: Capital letters of Unicode 16 and 17 with their small ones.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
NEW_CAPITALS |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}

_ENDED, _LETTERS, _OTHERS, _ONE_MORE, _TWO_MORE = range(5)


@functools.cache
def word_marks() -> scan.Transducer:
    """Marks the first symbol of each word (1), what goes on (0) and what is dropped (2)."""
    moves, marks = np.zeros((5, 9), np.uint8), np.ones((5, 9), np.uint8)
    for symbol, state in ((scan.LETTER, _LETTERS), (scan.OTHER, _OTHERS)):
        moves[:, symbol] = state
        marks[state, symbol] = 0
    marks[:, [scan.SPACE, scan.LAST_SPACE, scan.BLANK, scan.END]] = 2
    for symbol, state in ((scan.SHORT_ENDING, _ONE_MORE), (scan.LONG_ENDING, _TWO_MORE)):
        moves[:, symbol] = state
        moves[_OTHERS, symbol], marks[_OTHERS, symbol] = _OTHERS, 0
    moves[_TWO_MORE, scan.LETTER], moves[_ONE_MORE, scan.LETTER] = _ONE_MORE, _ENDED
    marks[[_TWO_MORE, _ONE_MORE], scan.LETTER] = 0
    return scan.Transducer(moves, marks)


@functools.cache
def classes_and_capitals() -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point, and whether it is one of the new capitals."""
    classes, capitals = scan.code_point_classes().copy(), np.zeros(len(scan.code_point_classes()), bool)
    for kind, ranges in ((scan.LETTER, NEW_LETTERS), (scan.NUMBER, NEW_DIGITS)):
        for first, last in ranges:
            classes[first : last + 1] = kind
    capitals[list(NEW_CAPITALS)] = True
    return classes, capitals


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordTransducer:
    """Reads bytes of a word (its last one plus 256) and counts the word's tokens.

    After each byte, the last token of the encoding so far decides the rest: a token can
    follow another one if the two stay apart when encoded together.  A state holds the
    bytes that a longer token could still take back, and the last token and the relative
    count at each position among them.
    """

    def __init__(self, rules: bytes) -> None:
        model = json.loads(rules)
        suffix = model["model"]["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {tuple(m): rank for rank, m in enumerate(merges)}
        letters = byte_letters()
        self.symbols = letters + [c + suffix for c in letters]
        self.tokens = {c for c in self.symbols} | {a + b for a, b in self.merges}
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t.removesuffix(suffix)) + 1)}
        self.special = [t["content"] for t in model["added_tokens"]]
        self.apart = functools.lru_cache(200_000)(lambda a, b: self.encode(self.parts(a) + self.parts(b)) == [a, b])
        self.suffix = suffix
        self.restart()

    def parts(self, token: str) -> list[str]:
        body = list(token.removesuffix(self.suffix))
        return body[:-1] + [body[-1] + self.suffix] if token.endswith(self.suffix) else body

    def encode(self, parts: list[str]) -> list[str]:
        """Plain BPE over a few symbols."""
        while len(parts) > 1:
            rank, i = min((self.merges.get((a, b), len(self.merges)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.merges):
                break
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
        return parts

    def restart(self) -> None:
        start = ("", (None,), (0,))
        self.states, self.numbers = [start], {start: 0}
        self.columns = np.full(512, -1, np.int64)  # of the symbols seen so far
        self.table = np.full((1 << 14, 128), -1, np.int32)

    def move(self, state: int, symbol: int) -> int:
        """Compiles one transition: the next state times 64, plus the added tokens plus 32."""
        read, lasts, counts = self.states[state]
        letter = self.symbols[symbol]
        whole = read + letter
        for i, (last, count) in enumerate(zip(lasts, counts, strict=True)):
            token = whole[i:]
            if token in self.tokens and (last is None or self.apart(last, token)):
                break
        added = count + 1
        if symbol >= 256:
            return added + 32
        keep = next((i for i in range(len(whole)) if whole[i:] in self.beginnings), len(whole))
        lasts, counts = (*lasts, token)[keep:], tuple(c - added for c in (*counts, added)[keep:])
        after = (whole[keep:], lasts, counts)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number * 64 + added + 32

    def count(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; all words advance by one byte at a time."""
        if len(self.states) > COMPILED_STATES:
            self.restart()
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=512)).tolist():
            if self.columns[symbol] < 0:
                self.columns[symbol] = self.columns.max() + 1
        while self.columns.max() >= self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, 64)), constant_values=-1)
        columns = self.columns[symbols]
        order = np.argsort(-lengths, kind="stable")
        starts, active = starts[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        states, totals = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for i, n in enumerate(active.tolist()):
            at = starts[:n] + i
            moves = self.table[states[:n], columns[at]]
            if len(new := np.flatnonzero(moves < 0)):
                keys = np.unique(states[new] * 512 + symbols[at[new]])
                for state, symbol in zip((keys // 512).tolist(), (keys % 512).tolist(), strict=True):
                    made = self.move(state, symbol)
                    self.table[state, self.columns[symbol]] = made
                while len(self.states) > len(self.table):
                    self.table = np.pad(self.table, ((0, 1 << 14), (0, 0)), constant_values=-1)
                moves[new] = self.table[states[new], columns[at[new]]]
            states[:n] = moves // 64
            totals[:n] += moves % 64 - 32
        counts = np.empty_like(totals)
        counts[order] = totals
        return counts


@functools.lru_cache(maxsize=2)
def compiled(rules: bytes) -> WordTransducer:
    return WordTransducer(rules)


def count_tokens(texts: list[str], words: WordTransducer) -> np.ndarray:
    """The number of tokens of each text."""
    special = re.compile("|".join(map(re.escape, words.special)) or r"(?!)")
    totals = np.fromiter((len(special.findall(t)) if "<" in t else 0 for t in texts), np.int64, len(texts))
    plain = (special.sub("\n", t) if n else t for t, n in zip(texts, totals.tolist(), strict=True))
    # Letters are made lower-case one by one, so a final sigma gets no form of its own.
    texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in plain]
    points, stops = scan.joined(texts)
    class_of, capitals = classes_and_capitals()
    if capitals[points].any():
        texts = [t.translate(NEW_CAPITALS) for t in texts]
        points, stops = scan.joined(texts)
    classes = class_of[points]
    classes[stops] = scan.END
    short, long = scan.endings(np.where(classes == scan.END, 0, points))
    classes[short], classes[long] = scan.SHORT_ENDING, scan.LONG_ENDING
    marks = word_marks().run(classes)
    cuts = np.flatnonzero(marks)
    widths = np.ones(len(points), np.uint8)
    for limit in (0x7F, 0x7FF, 0xFFFF):
        widths += points > limit
    offsets = np.append(0, np.cumsum(widths, dtype=np.int64))
    symbols = np.frombuffer("\n".join([*texts, ""]).encode("utf-8"), np.uint8).astype(np.int64)
    ends = np.append(cuts[1:], len(points))
    word = marks[cuts] == 1
    starts, ends, cuts = offsets[cuts[word]], offsets[ends[word]], cuts[word]
    symbols[ends - 1] += 256
    counts = np.append(0, np.cumsum(words.count(symbols, starts, ends - starts)))
    return totals + np.diff(counts[np.searchsorted(cuts, stops)], prepend=0)


def token_counts(documents: DataFrame, rules_path: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``."""
    rules = shared_bytes(documents.sparkSession, rules_path)

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        texts = [t or "" for t in texts]
        counts = count_tokens(texts, compiled(rules.value))
        sizes = np.fromiter((len(t.encode("utf-8")) for t in texts), np.int64, len(texts))
        return {"n_bytes": pa.array(sizes), "n_tokens": pa.array(counts), "over_limit": pa.array(counts > limit)}

    return map_texts(documents, {key: key}, text, "n_bytes long, n_tokens long, over_limit boolean", work)
