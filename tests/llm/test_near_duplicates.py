"""The n-gram join against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wharf.llm import near_duplicates


def shingles(text: str | None, words: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, words) for i, t in sorted(texts.items())}
    holders: dict[tuple, list[int]] = {}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared: dict[int, int] = {}
        for gram in own:
            for j in holders.setdefault(gram, []):
                shared[j] = shared.get(j, 0) + 1
            holders[gram].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def found(documents, **options) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.classes(documents, **options).collect()}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_stored_documents(spark, medium, words, percent):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    expected = brute_force(dict(documents.select("doc_id", "text").collect()), words, percent)
    assert found(documents, words=words, percent=percent) == expected


@pytest.mark.parametrize(("block", "held", "crowd"), [(400_000, 2_000_000, 1000), (3_000, 500, 1000), (3_000, 2_000, 5)])
def test_edited_copies(spark, monkeypatch, block, held, crowd):
    """One large group whose members differ more or less, copies, and short texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", block)
    monkeypatch.setattr(near_duplicates, "HELD_SIGNATURES", held)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "A b", 4: "a\tB", 5: "a b c d", 6: "x a b c d"}
    for i in range(10, 400):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = f"v{draw.randint(0, 50)}"
        texts[i] = " ".join(words[draw.randint(0, 4) :])
    texts |= {i: texts[i - 400] for i in range(500, 600)}
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, signature string")
    assert found(documents, words=4, percent=85) == brute_force(texts, 4, 85)


def test_copies_do_not_gather_at_a_signature(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 100)
    text = " ".join(f"w{i}" for i in range(90))
    documents = spark.range(1000).selectExpr("id", f"concat('{text}', if(id % 3 = 0, ' end', '')) AS text").coalesce(2)
    signed = near_duplicates.signed(documents, 4, 85)
    assert signed.where("id IS NOT NULL").groupBy("signature").count().agg({"count": "max"}).first()[0] <= 2
    sets = spark.createDataFrame([], "first long, n long, sketch binary")
    assert near_duplicates.candidate_groups(signed, sets, 85).groupBy("group").count().collect() == [(0, 1000)]


@pytest.mark.parametrize("percent", [75, 85, 99])
def test_sketches_keep_links_and_part_other_sets(percent):
    """Sets of all sizes, each with one that is just similar enough and one that shares a passage."""
    draw = np.random.default_rng(7)
    sets = []
    for size in [1, 2, 15, 16, 17, 90, 128, 400, 1023, 1025, 5000, 40_000]:
        whole = np.unique(near_duplicates.mixed(draw.integers(0, 1 << 62, size, dtype=np.uint64)))
        less = np.sort(draw.permutation(whole)[: -(-len(whole) * percent // 100)])
        other = np.unique(near_duplicates.mixed(draw.integers(0, 1 << 62, size, dtype=np.uint64)))
        other[: size // 4] = whole[: size // 4]
        sets += [whole, less, np.unique(other)]
    found = near_duplicates.similar(np.array([len(s) for s in sets]), [near_duplicates.sketch(s) for s in sets], percent)
    assert (found[::3] == found[1::3]).all()
    assert len(set(found.tolist())) >= 15


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}


@pytest.mark.parametrize("percent", [75, 80, 85, 99])
def test_linked_sets_share_a_signature(percent):
    draw = np.random.default_rng(1)
    for _ in range(3000):
        whole = np.unique(near_duplicates.mixed(draw.integers(0, 1 << 62, int(np.exp(draw.uniform(0, 8))), dtype=np.uint64)))
        less = np.sort(draw.permutation(whole)[: -(-len(whole) * percent // 100)])
        assert np.intersect1d(*(near_duplicates.signatures(s, percent) for s in (whole, less))).size
