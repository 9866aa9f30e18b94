"""Quality, toxicity, language, sharding and license operators on small and odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wharf.llm import language, licenses, quality, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"

#: Made up for the test: repeats, marks, blanks of all kinds.
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "a b c d e a b c d e",
    "a a a a a a a a a a a a",
    "x\ny z\nx\n\n \nx \ny z\nend",
    "one two three four five six seven eight nine ten\x0beleven\x0ctwelve\rthirteen",
    "p q r s t u p q r s t v w p q r s t q r s t u",
    "50% of $3 & #1 | <b> *",
    "ÀÉ 中文 😀 MIXED Case　wide hard",
    " ".join(f"w{i % 97}" for i in range(5000)),
    " ".join(f"w{i}" for i in range(5000)),
]


def expected_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_equal_brute_force(spark):
    rows = [(i, t, None if i % 3 else "en", "s") for i, t in enumerate(TEXTS)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected_measures(TEXTS[r["doc_id"]])
        assert not (r["kept"] and r["base_failed"])


def test_quality_measures_of_stored_documents(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    found = {r["doc_id"]: r for r in quality.measures(documents).collect()}
    for doc_id, text in documents.select("doc_id", "text").collect():
        r = found[doc_id]
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected_measures(text)


def test_thresholds_follow_the_group(spark):
    """Texts full of symbols pass where they are usual and fail where they are not."""
    usual, marked = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}#" for i in range(20))
    rows = [(i, marked if i % 2 else marked + " x", "code", "a") for i in range(300)]
    rows += [(1000 + i, usual, "en", "b") for i in range(300)] + [(2000, marked, "en", "b"), (2001, marked, "en", "small")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] for i in [*range(300), *range(1000, 1300)])
    assert not kept[2000]


def test_quality_separates_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.95
    assert shares[0] < 0.05


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scored = toxicity.score(documents, toxicity.fit(documents, labels.where(~held)), {"doc_id": "doc_id"}).join(labels.where(held), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) / len(scored) > 0.93


def test_toxicity_shares_vectors_with_misspellings():
    """Both words and their misspelling are made up for the test."""
    texts = [f"the {w} went by {i} times" for i in range(60) for w in ("grumblefink", "marigold")]
    model = toxicity.train(texts, [1, 0] * 60)
    assert model.score("a grumblefinnk passed") > 0.5 > model.score("a marigolld passed")


def test_toxicity_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "a", "b"), (2, "", "a", "b"), (3, "... !", "a", "b"), (3, "... !", "a", "b")], SCHEMA)
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (nothing, spark.createDataFrame([(1, 1), (2, 0), (9, None)], "doc_id long, toxic int")):
        rows = toxicity.score(documents, toxicity.fit(documents, labels), {"doc_id": "doc_id"}).collect()
        assert len(rows) == 4
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_held_out_documents(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = language.identify(documents.where(held), language.learn_profiles(documents.where(~held)), ("doc_id", "lang")).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) / len(found) > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(1, None, "en", ""), (2, "", "en", ""), (3, "12 !", "en", ""), (4, "the cat", "en", ""), (5, "le chat", None, ""), (4, "the cat", "en", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(documents, language.learn_profiles(documents)).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en")]
    empty = language.learn_profiles(documents.limit(0))
    assert {r["lang_pred"] for r in language.identify(documents, empty).collect()} == {"und"}


def test_profile_ranks_by_count_then_code_point(spark):
    documents = spark.createDataFrame([(1, "aab", "x", "")], SCHEMA)
    rows = sorted(tuple(r) for r in language.learn_profiles(documents, length=2).select("rank", "gram").collect())
    assert rows == [(0, ord("a")), (1, ord("b"))]


def check_shards(rows, texts: dict, shards: int, tolerance: float) -> None:
    assert len(rows) == len(texts)
    sizes, slots = Counter(), {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= tolerance * mean for s in range(shards))


@pytest.mark.parametrize("range_rows", [1_000_000, 20])
def test_shards_are_even(spark, medium, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    texts = dict(documents.select("doc_id", "text").collect())
    check_shards(sharding.shard(sharding.records(documents), 40).collect(), texts, 40, 0.03)


def test_copies_are_cut_between_shards(spark):
    texts = {i: "the same text for all" if i % 3 else f"text number {i}" for i in range(20_000)} | {20_000: None, 20_001: ""}
    documents = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    check_shards(sharding.shard(sharding.records(documents), 8).collect(), texts, 8, 0.02)


def test_shards_of_nothing(spark):
    assert sharding.shard(sharding.records(spark.createDataFrame([], SCHEMA)), 4).collect() == []


def labels_of(spark, texts: list[str | None], **options) -> list:
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA), **options)
    return rows.orderBy("doc_id").collect()


def test_phrases(spark):
    rows = labels_of(spark, [None, "", "MIT License, mit-license", "gnu general public", "submit license", "the CC BY-SA 4.0 and Apache\nLicense é"])
    found = [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows]
    assert found == [(0, 0, None, None, ""), (0, 0, None, None, ""), (4, 2, 0, 2, "mit"), (3, 0, None, None, ""), (2, 0, None, None, ""), (10, 2, 1, 7, "apache,cc-by")]


def test_markup(spark):
    template = {"t": "granted to {2} [without any fee] for use"}
    texts = ["granted to Ann for use", "Granted to Ann Lee, without any fee, for USE", "granted to for use", "granted to a b c for use", "granted to Ann without fee for use", "granted granted to X for use."]
    rows = labels_of(spark, texts, phrases={}, templates=template)
    assert [r["labels"] for r in rows] == ["t", "t", "", "", "", "t"]


def test_longest_match_and_variants(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "under the Apache License, Version 1.1", "Licensed under the Apache License, Version 1.1", "Licensed under the Apache License, Version 2.0."]
    rows = labels_of(spark, texts, phrases={})
    assert [r["labels"] for r in rows] == ["", "cc-by-statement", "", "", "apache-statement"]
    assert [r["score"] for r in rows] == [0, 1 - 0.5 / 7, 0, 0, 1 - 0.5 / 9]


@pytest.mark.parametrize("label", ["mit-terms", "bsd-terms"])
def test_terms_count_only_as_a_whole(spark, label):
    whole = re.sub(r"[\[\]]", "", licenses.TEMPLATES[label]).replace("{10}", "the owner").replace("{1}", "holder")
    texts = [whole, whole.replace("liable", "responsible"), whole[:120], f"x {whole} y"]
    assert [r["labels"] for r in labels_of(spark, texts, phrases={})] == [label, "", "", label]
