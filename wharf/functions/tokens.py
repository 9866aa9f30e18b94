"""Tokenisation patterns.

A token is a maximal run of Unicode letters and digits.  With a lexicon, each
maximal run of Han characters inside a token is cut by forward maximum matching
(longest lexicon entry at the current position, else one character).  Both are
expressed as a single Java regular expression handed to ``regexp_extract_all``:
Java tries alternatives in order, so listing lexicon entries longest first makes
every match the longest entry beginning at the scan position, which is exactly
forward maximum matching.  Everything runs inside the JVM, row by row, with no
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# Han characters that are letters; others, such as the ideographic zero, end a token.
_HAN = r"[\p{IsHan}&&[\p{L}\p{Nd}]]"
# Letters and digits that are not Han: the non-Han parts of a token stay whole.
_NON_HAN_WORD = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
# Lexicon entries usable for matching: made only of Han letters.
ALL_HAN_PATTERN = rf"^{_HAN}+$"


def word_tokens(text: Column) -> Column:
    """Array of maximal letter/digit runs of ``text``, in order; a Han run is one token."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lexicon_pattern(words: Iterable[str]) -> str:
    """Regex that splits text into tokens, cutting Han runs by forward maximum matching.

    ``words`` must already be restricted to all-Han entries (``ALL_HAN_PATTERN``).
    Entries are grouped by their first character so each position tests one
    short alternation, longest entry first.  One-character entries change
    nothing (a lone Han character is a token anyway) and are skipped.
    """
    by_first: dict[str, list[str]] = {}
    for w in sorted(set(words)):
        if len(w) > 1:
            by_first.setdefault(w[0], []).append(w[1:])
    groups = []
    for first in sorted(by_first):
        rests = sorted(by_first[first], key=lambda r: (-len(r), r))
        groups.append(re.escape(first) + "(?:" + "|".join(re.escape(r) for r in rests) + ")")
    return "(?:" + "|".join(groups + [_HAN, _NON_HAN_WORD]) + ")"


def lexicon_tokens(text: Column, pattern: str) -> Column:
    """Tokens of ``text`` with Han runs segmented by the lexicon ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def keep_keywords(tokens: Column, stop_words: list[str]) -> Column:
    """Tokens longer than one code point that equal no stop word; order and repeats kept.

    The stop list becomes an ``IN`` list, which the optimizer turns into a hash
    set lookup.
    """
    if not stop_words:
        return F.filter(tokens, lambda t: F.char_length(t) > 1)
    stop = [F.lit(w) for w in stop_words]
    return F.filter(tokens, lambda t: (F.char_length(t) > 1) & ~t.isin(*stop))
