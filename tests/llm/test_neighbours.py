"""Approximate neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from wharf.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, bucket string"


def brute_force(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: -float(v @ vectors[query]) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (round(scores[i], 12), i))[:k]


def by_query(rows) -> dict[int, list]:
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r)
    assert all([r["rank"] for r in f] == list(range(1, len(f) + 1)) for f in found.values())
    return found


@pytest.mark.parametrize("longest", [0, neighbours.LONGEST])
def test_recall_and_scores(spark, medium, monkeypatch, longest):
    monkeypatch.setattr(neighbours, "LONGEST", longest)
    table = spark.read.parquet(f"{medium}/embeddings.parquet")
    vectors = {i: np.array(v, float) for i, v in table.select("vec_id", "embedding").collect()}
    found = by_query(neighbours.neighbours(table, table.where("vec_id % 20 = 0")).collect())
    assert sorted(found) == [i for i in sorted(vectors) if i % 20 == 0]
    hits = 0
    for query, rows in found.items():
        assert all(abs(r["score"] - vectors[query] @ vectors[r["vec_id"]]) < 1e-12 for r in rows)
        hits += len({r["vec_id"] for r in rows} & set(brute_force(vectors, query, 20)))
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("lengths", ["one long", "spread"])
def test_recall_of_mixed_lengths(spark, lengths):
    draw = np.random.default_rng(3)
    directions = draw.normal(size=(2000, 64))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    factors = np.where(np.arange(2000) == 7, 100.0, 1.0) if lengths == "one long" else np.exp(draw.normal(0, 0.4, 2000))
    rows = [(i, v.tolist(), "") for i, v in enumerate((directions * factors[:, None]).astype(np.float32))]
    vectors = {i: np.array(v) for i, v, _ in rows}
    table = spark.createDataFrame(rows, SCHEMA)
    found = by_query(neighbours.neighbours(table, table.where("vec_id % 20 = 0")).collect())
    hits = sum(len({r["vec_id"] for r in answers} & set(brute_force(vectors, query, 20))) for query, answers in found.items())
    assert hits >= 0.9 * 20 * 100


def test_odd_vectors_copies_and_ties(spark):
    """With every axis probed the search is exact, whatever the vectors' lengths."""
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=5) * draw.uniform(0.1, 9) for i in range(60)} | {i: np.ones(5) for i in range(60, 120)}
    rows = [(i, v.astype(np.float32).tolist(), "") for i, v in vectors.items()]
    odd = [(200, None, ""), (201, [0.0] * 5, ""), (202, [1.0, None, 1.0, 1.0, 1.0], ""), (203, [float("nan")] * 5, ""), (204, [float("inf")] * 5, ""), (205, [1.0], ""), (206, [], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    exact = {i: np.array(v, float) for i, v, _ in rows}
    found = by_query(neighbours.neighbours(table, table, 7, probes=16, tables=1).collect())
    assert sorted(found) == sorted(exact)
    for query, answers in found.items():
        assert [r["vec_id"] for r in answers] == brute_force(exact, query, 7)


@pytest.mark.parametrize(("count", "k"), [(15, 20), (60, 40)])
def test_as_many_answers_as_there_are(spark, monkeypatch, count, k):
    monkeypatch.setattr(neighbours, "LONGEST", 10)
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(count, 64)).astype(np.float32).astype(float)))
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in vectors.items()], SCHEMA)
    found = by_query(neighbours.neighbours(table, table, k).collect())
    assert [len(found[i]) for i in vectors] == [min(k, count - 1)] * count


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.5], "")], SCHEMA)
    rows = neighbours.neighbours(two, two, probes=8).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in rows) == [(1, 2), (2, 1)]
    assert neighbours.neighbours(two.limit(0), two.limit(0)).collect() == []
