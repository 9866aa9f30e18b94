"""The corpus pipeline and its row filters on small odd tables."""

from __future__ import annotations

import random

import corpus_pipeline
from wharf.llm import near_duplicates, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randint(0, 5000)}" for _ in range(words))


def table(spark, texts: dict[int, str | None], more=()):
    rows = [(i, t, "en", "s", 1, 0.5, True) for i, t in texts.items()]
    return spark.createDataFrame(rows + list(more), SCHEMA)


def test_filters_keep_whole_rows(spark):
    """Extra columns have names that the operators use themselves."""
    texts = {i: prose(i) for i in range(40)} | {50: None, 51: "", 52: "short", 53: prose(3), 54: prose(4) + " end", 55: "# " * 50}
    odd = [(7, prose(7), None, None, None, None, None), (None, prose(70), None, "s", 1, 0.1, False)]
    documents = table(spark, texts, odd)
    good = quality.keep_good(documents)
    assert good.schema == documents.schema
    kept = [r["doc_id"] for r in good.collect()]
    assert len(kept) == 44
    assert not {50, 51, 52, 55} & set(kept)
    clean = toxicity.keep_clean(documents, toxicity.Model({"<w1>": 100.0}, -1.0))
    assert clean.columns == documents.columns
    assert clean.count() == documents.count()
    first = near_duplicates.keep_first(documents)
    assert first.columns == documents.columns
    left = sorted(str(r["doc_id"]) for r in first.collect())
    assert left == sorted(map(str, [*range(40), 50, 51, 52, 55, None]))


def test_rows_that_share_a_key_or_have_none(spark):
    """Only copies of a text go, whatever the keys are."""
    rows = [(5, prose(1)), (5, prose(2)), (5, None), (5, None), (3, prose(2) + " end"), (None, prose(1)), (None, prose(3)), (None, prose(3)), (9, prose(4)), (2, prose(4))]
    documents = table(spark, {}, [(i, t, "en", "s", 1, 0.5, True) for i, t in rows])
    left = [(r["doc_id"], r["text"]) for r in near_duplicates.keep_first(documents).collect()]
    assert sorted(left, key=str) == sorted([(5, prose(1)), (5, None), (5, None), (3, prose(2) + " end"), (None, prose(3)), (2, prose(4))], key=str)


def test_whole_pipeline(spark, small):
    packed = corpus_pipeline.run(spark, small)
    rows = packed.collect()
    documents = spark.read.parquet(f"{small}/documents.parquet").count()
    assert 0.5 * documents < len({r["doc_id"] for r in rows}) < documents
    fill: dict[int, int] = {}
    for r in rows:
        fill[r["sequence_id"]] = fill.get(r["sequence_id"], 0) + r["length"]
    assert max(fill.values()) <= 4096


def test_nothing_passes_through(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    documents = table(spark, {})
    for stage in (quality.keep_good, near_duplicates.keep_first, lambda d: toxicity.keep_clean(d, toxicity.fit(d, labels))):
        documents = stage(documents)
        assert documents.count() == 0
