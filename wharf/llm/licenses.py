"""License scans with template markup.

A template is a license text in words, with three kinds of markup: ``[...]`` may be
missing, ``{n}`` stands for one to ``n`` words of any kind (a name, a year), and a text must
not go on with a word marked ``-word``, which would name another license.  Templates compile
into automata over words.  A text carries a template's label where all mandatory words
follow each other exactly; only marked regions may differ.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with
A-Z in lower case.  Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from wharf.llm.batches import map_texts

#: Phrases that name a license, whatever stands around them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Statements that put a text under a license or copy its terms.
TEMPLATES = {
    "gpl-statement": "[this {3} is] {1} under the [terms of the] gnu general public license [as published by the free software foundation] [either] [version {1} [0] [of the license]]",
    "apache-statement": "licensed under the apache license [[version] 2 [0]] -version -1",
    "mit-statement": "{1} under the [terms of the] mit license",
    "cc-by-statement": "{1} under [a] [the] [creative commons] cc by [1] [2] [3] [4] [0] [5] [license] -nc -nd -sa",
    "mit-terms": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
        "notice and this permission notice [including the next paragraph] shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express or "
        "implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other "
        "liability whether in an action of contract tort or otherwise arising from out of or in connection with the "
        "software or the use or other dealings in the software"
    ),
    "bsd-terms": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met [1] redistributions of source code must retain the above copyright notice this "
        "list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above "
        "copyright notice this list of conditions and the following disclaimer in the documentation and or other "
        "materials provided with the distribution [[3] neither the name of {10} nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission] "
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a particular "
        "purpose are disclaimed in no event shall the copyright {1} or contributors be liable for any direct indirect "
        "incidental special exemplary or consequential damages including but not limited to procurement of substitute "
        "goods or services loss of use data or profits or business interruption however caused and on any theory of "
        "liability whether in contract strict liability or tort including negligence or otherwise arising in any way "
        "out of the use of this software even if advised of the possibility of such damage"
    ),
    "copyright-notice": "copyright [c] {1} [{6}] all rights reserved",
}

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"\[|\]|\{\d+\}|[^\s\[\]{}]+")


class Automaton:
    """States with moves on one word, on any word, and moves that read nothing."""

    def __init__(self, template: str) -> None:
        self.words: list[dict[bytes, set[int]]] = [{}]
        self.any: list[set[int]] = [set()]
        self.free: list[set[int]] = [set()]
        self.refused: set[bytes] = set()
        opened: list[int] = []
        at = 0
        for token in _MARKUP.findall(template):
            if token == "[":
                opened.append(at)
            elif token == "]":
                after = self._state()
                self.free[at].add(after)
                self.free[opened.pop()].add(after)
                at = after
            elif token[0] == "-":
                self.refused.add(token[1:].encode("utf-8"))
            elif token[0] == "{":
                steps = [at, *(self._state() for _ in range(int(token[1:-1])))]
                after = self._state()
                for a, b in zip(steps, steps[1:], strict=False):
                    self.any[a].add(b)
                    self.free[b].add(after)
                at = after
            else:
                after = self._state()
                self.words[at].setdefault(token.encode("utf-8"), set()).add(after)
                at = after
        self.accepting = at
        self.start = self._closed({0})
        self.known: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}
        self.alphabet = {w for moves in self.words for w in moves}
        # The rarest sure sign of a match: a mandatory word that no other state can skip.
        self.mandatory = [t.encode("utf-8") for t in self._outside(template)]

    @staticmethod
    def _outside(template: str) -> list[str]:
        depth, found = 0, []
        for token in _MARKUP.findall(template):
            depth += (token == "[") - (token == "]")
            if depth == 0 and token[0] not in "[]{-":
                found.append(token)
        return found

    def _state(self) -> int:
        for moves, new in ((self.words, {}), (self.any, set()), (self.free, set())):
            moves.append(new)
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()] - found:
                found.add(state)
                todo.append(state)
        return frozenset(found)

    def step(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        """The next set of states; sets are compiled when first reached."""
        key = (states, word if word in self.alphabet else None)
        if (after := self.known.get(key)) is None:
            after = self._closed({t for s in states for t in self.any[s] | self.words[s].get(word, set())})
            self.known[key] = after
        return after

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match from ``start`` ends, or -1."""
        states, end = self.start, -1
        for i in range(start, len(words)):
            states = self.step(states, words[i])
            if self.accepting in states:
                end = i + 1
            if not states:
                break
        return -1 if end >= 0 and words[end : end + 1] and words[end] in self.refused else end


@functools.cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton]]:
    return [(label, Automaton(template)) for label, template in templates]


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every start of consecutive words equal to the phrase."""
    places, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                places.append(at)
    except ValueError:
        return places


def template_labels(words: list[bytes], templates: list[tuple[str, Automaton]]) -> dict[str, int]:
    """Labels of the templates that match somewhere, with the most words matched."""
    present, found = set(words), {}
    for label, automaton in templates:
        if present.issuperset(automaton.mandatory):
            for start in range(len(words)):
                if (end := automaton.match(words, start)) >= 0:
                    found[label] = max(found.get(label, 0), end - start)
    return found


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: the key, ``n_words``, ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score``.

    ``n_base`` counts the places of all phrases; the first and last of them are word
    numbers from 0.  The score is 0 without a label, 0.5 where a license is only named, and
    nears 1 with the length of the longest template matched.
    """
    named = [(p.encode("utf-8").split(), label) for p, label in (PHRASES if phrases is None else phrases).items()]
    marked = tuple((TEMPLATES if templates is None else templates).items())

    def work(texts: list[str | None]) -> dict[str, pa.Array]:
        rows = []
        for value in texts:
            words = _WORD.findall((value or "").encode("utf-8").lower())
            places = [(at, label) for phrase, label in named for at in phrase_places(words, phrase)]
            base = {label for _, label in places}
            own = template_labels(words, compiled(marked))
            starts = [at for at, _ in places]
            score = 1 - 0.5 / (1 + max(own.values(), default=0)) if base or own else 0.0
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(own))), score))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return {n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds, strict=True))}

    return map_texts(documents, {key: key}, text, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", work)
