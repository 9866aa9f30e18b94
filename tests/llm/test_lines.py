"""Repeated lines, texts rearranged for filling in their middle, and spelling variants, each against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wharf.llm import fill_in_middle, line_dedup, queries, spelling

BLANKS = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def stored(spark, folder) -> dict[int, str | None]:
    return dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


# ---------------------------------------------------------------- repeated lines


def without_repeats(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """``id, lines, dropped lines, text left`` of every row."""
    def number(i):
        return -(1 << 63) if i is None else i

    split = [(i, [(line, lower(line.strip(BLANKS))) for line in (t or "").split("\n")]) for i, t in rows]
    holders: dict[str, list[int]] = {}
    for i, lines in split:
        for k in {k for _, k in lines if len(k) >= 20}:
            holders.setdefault(k, []).append(number(i))
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    left = [(i, len(lines), [line for line, k in lines if not (k in gone and gone[k] > number(i))]) for i, lines in split]
    return [(i, n, n - len(kept), "\n".join(kept)) for i, n, kept in left]


def lines_found(documents, **options) -> list[tuple]:
    return [(r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in line_dedup.drop_repeated_lines(documents, **options).collect()]


@pytest.mark.parametrize("batches", [1, 4, 18])
def test_repeated_lines(spark, batches):
    """Ties, repeated and missing ids, short lines, letters beyond ASCII, and batches enough for three levels."""
    draw = random.Random(3)
    common = [f"  This line No. {i} stands in many texts{' ' * (i % 3)}" for i in range(12)] + ["Ünter ÄLL umlauts ÉÈ stay as they are", "short line", "", " \t", "x" * 20, "y" * 19]
    rows: list[tuple] = [(i, "\n".join(draw.choice([str.upper, str.lower, str])(draw.choice(common)) for _ in range(draw.randint(0, 9)))) for i in range(-30, 120)]
    rows += [(7, common[0] + "\nonly here, but long enough to count"), (7, common[0] + "\nonly here, but long enough to count"), (None, common[1]), (None, None), (None, common[1]), (200, ""), (201, "\n"), (202, None)]
    rows.append((500, "\n".join(["a line that one text repeats very often"] * 3000)))
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, h string, last int")
    assert sorted(lines_found(documents, batches=batches), key=repr) == sorted(without_repeats(rows), key=repr)


def test_repeated_lines_of_stored_documents(spark, medium):
    rows = queries.documents_without_repeated_lines(spark, medium).collect()
    expected = {i: (n, gone, sha(text)) for i, n, gone, text in without_repeats(list(stored(spark, medium).items()))}
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows} == expected
    assert sum(r["n_dropped"] for r in rows) > 100


def test_settled_lines_are_not_indexed_again(spark):
    index = line_dedup.LineIndex(spark)
    for first in (300, 200, 100):
        index.add(spark.range(first, first + 50).selectExpr("id", "if(id % 2 = 0, 1L, id) AS h", "0 AS g"))
    assert [run.where("h = 1").count() for _, run in index.runs] == [1, 0, 0]
    index.add(spark.range(50).selectExpr("id", "id + 1000 AS h", "0 AS g"))
    assert [level for level, _ in index.runs] == [1]
    assert index.repeated().collect() == [(1, 0, 25, 348)]


def test_no_documents_have_no_lines(spark):
    assert lines_found(spark.createDataFrame([], "doc_id long, text string")) == []


# ---------------------------------------------------------------- fill in the middle

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected_forms(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    ends = [0] + [m.end() for m in TOKENS.finditer(text)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark):
    """Blanks of all kinds, marks inside texts and next to cuts, wide characters, and a very long text."""
    draw = random.Random(1)
    texts = [None, "", " ", "\n\n", "a", " a", "a ", "a\x0bb\x0c", "中文 字　é 😀 x", "a <P> b", "< <P <S M> > S> <M", "x\x00y z\x85w"]
    texts += ["".join(draw.choice(["a", "é", "😀", " ", "\t", "<", "S", ">"]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += ["word " * 60_000, "b " * 300_000, " " * 70_000 + "end", "x" * 200_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i + 1000, texts[-1 - i % 4]) for i in range(20)] + [(None, "a b c"), (5, " a"), (5, " a")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    made = fill_in_middle.fill_in_middle(documents)
    found = made.select("*", fill_in_middle.restored(made["output"], made["form"]).alias("back")).collect()
    assert [tuple(r)[1:-1] for r in found] == [expected_forms(i, t) for i, t in rows]
    assert [r["back"] for r in found] == [t or "" for _, t in rows]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_rearranged_stored_documents(spark, medium):
    texts = stored(spark, medium)
    for r in queries.fill_in_middle_digests(spark, medium).collect():
        n, form, prefix, middle, output = expected_forms(r["doc_id"], texts.pop(r["doc_id"]))
        assert tuple(r)[1:6] == (n, form, prefix, middle, sha(output))
        assert form == "plain" or r["restored_sha256"] != r["output_sha256"]
    assert not texts


@pytest.mark.parametrize("share", [0.0, 0.01, 0.3, 0.999, 1.0])
def test_nth_member_of_a_set(share):
    draw = np.random.default_rng(2)
    members = draw.random(200_000) < share
    members[70_000:90_000] = True
    members[131_072:196_608] = draw.random(65_536) < 0.5
    found = fill_in_middle.BoundarySet(members)
    assert len(found) == members.sum()
    assert (found.select(np.arange(len(found))) == np.flatnonzero(members)).all()


# ---------------------------------------------------------------- spelling variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[start + 1 :] == b[start + 1 :]
    return len(b) == len(a) + 1 and a[start:] == b[start + 1 :]


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    """``n, form, form_n, root, n_near`` of every word."""
    without: dict[str, set[str]] = {}
    for w in counts:
        for key in {w} | {w[:i] + "\0" + w[i + 1 :] for i in range(len(w))} | {w[:i] + w[i + 1 :] for i in range(len(w))}:
            without.setdefault(key, set()).add(w)
    others: dict[str, set[str]] = {w: set() for w in counts}
    for group in without.values():
        for a in group:
            others[a] |= {b for b in group if near(a, b)}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in others.items() if found}
    form = {w: o for w, o in best.items() if counts[o] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (n, form.get(w), counts.get(form.get(w)), root(w), len(others[w])) for w, n in counts.items()}


def variants_found(rows) -> dict[str, tuple]:
    return {r["word"]: (r["n"], r["form"], r["form_n"], r["root"], r["n_near"]) for r in rows}


def test_variants_of_drawn_words(spark):
    """Few letters make many near words, repeated bigrams and ties."""
    draw = random.Random(4)
    counts = {"".join(draw.choice("abéÿ") for _ in range(draw.randint(6, 9))): draw.choice([5, 6, 30, 160, 5000]) for _ in range(3000)}
    vocab = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants_found(spelling.variants(vocab).collect()) == expected_variants(counts)


def test_variants_of_stored_documents(spark, medium):
    counts: Counter[str] = Counter()
    for doc_id, text in stored(spark, medium).items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    expected = expected_variants({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert variants_found(queries.spelling_variants(spark, medium).collect()) == expected
    assert any(form for _, form, *_ in expected.values())


def test_odd_texts_and_no_words(spark):
    texts = [(1, None), (2, ""), (None, "Straße GROẞE Àbcdef"), (3, "abcdef" * 20_000), (3, "one two")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    words = spelling.with_planted_errors(spelling.words_of(documents), one_in=1 << 40)
    assert sorted(r["word"] for r in words.collect()) == ["abcdef" * 20_000, "straße", "Àbcdef"]
    assert spelling.variants(spelling.vocabulary(words)).collect() == []
