"""Finite-state transducers run by an associative scan over whole arrays of symbols.

A symbol acts on the machine as a function from states to states.  Functions compose
associatively, so the state at every position comes from a prefix scan: compose inside
blocks, scan the blocks' totals, then apply each block's entry state.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

BLOCK = 64

#: Classes of code points, and the two that depend on what follows.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, BLANK, END, SHORT_ENDING, LONG_ENDING = range(9)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Transducer:
    """``moves[state][symbol]`` is the next state, ``marks[state][symbol]`` the output."""

    def __init__(self, moves: np.ndarray, marks: np.ndarray) -> None:
        self.marks = np.asarray(marks)
        symbols = [tuple(column) for column in np.asarray(moves).T.tolist()]
        functions = list(dict.fromkeys(symbols))
        known = {f: i for i, f in enumerate(functions)}
        for first in functions:  # grows until the set is closed under composition
            for then in symbols:
                if (both := tuple(then[s] for s in first)) not in known:
                    known[both] = len(functions)
                    functions.append(both)
        # Tables are flat: a function is named by the start of its row.
        self.of_symbol = np.array([known[f] for f in symbols], np.intp)
        self.apply = np.array(functions, np.uint8)
        rows = [[known[tuple(g[s] for s in f)] * len(functions) for g in functions] for f in functions]
        self.compose = np.array(rows, np.intp).reshape(-1)

    def states(self, symbols: np.ndarray, start: int = 0) -> np.ndarray:
        """The state before each symbol."""
        states = np.empty(len(symbols) + 1, np.uint8)
        states[0] = start
        states[1:] = self._after(self.of_symbol.take(symbols), start)
        return states[:-1]

    def run(self, symbols: np.ndarray, start: int = 0) -> np.ndarray:
        """The output at each symbol."""
        width = self.marks.shape[1]
        return self.marks.reshape(-1).take(self.states(symbols, start) * np.uint8(width) + symbols)

    def _after(self, functions: np.ndarray, start: int) -> np.ndarray:
        if len(functions) <= BLOCK:
            states = np.empty(len(functions), np.uint8)
            for i, f in enumerate(functions.tolist()):
                start = states[i] = self.apply[f, start]
            return states
        blocks = -(-len(functions) // BLOCK)
        padded = np.zeros(blocks * BLOCK, np.intp)
        padded[: len(functions)] = functions
        inside = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
        inside[0] *= len(self.apply)
        for i in range(1, BLOCK):
            inside[i] += inside[i - 1]
            self.compose.take(inside[i], out=inside[i], mode="clip")
        inside //= len(self.apply)
        entry = np.empty(blocks, np.intp)
        entry[0], entry[1:] = start, self._after(inside[-1], start)[:-1]
        inside *= self.apply.shape[1]
        inside += entry
        return self.apply.reshape(-1).take(inside).T.reshape(-1)[: len(functions)]


@functools.cache
def code_point_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    majors = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)])
    classes[majors == ord("L")] = LETTER
    classes[majors == ord("N")] = NUMBER
    classes[WHITE_SPACE] = BLANK
    classes[0x20] = SPACE
    return classes


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by one stop, and the stops' positions."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    return points, stops


def endings(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an apostrophe is followed by s, t, m or d, and where by re, ve or ll."""
    at = np.flatnonzero(points == ord("'"))
    next1, next2 = (np.append(points, [0, 0])[at + i] for i in (1, 2))
    pairs = next1.astype(np.int64) << 32 | next2
    return at[np.isin(next1, [ord(c) for c in "stmd"])], at[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
