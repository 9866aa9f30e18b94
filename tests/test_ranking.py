import math
import random

from wharf.operators import textrank


def brute_words(words, rounds=50):
    nodes = sorted(set(words))
    nbr = {w: set() for w in nodes}
    for i, a in enumerate(words):
        for b in words[i + 1:i + 5]:
            if a != b:
                nbr[a].add(b)
                nbr[b].add(a)
    s = {w: 1.0 for w in nodes}
    for _ in range(rounds):
        s = {v: 0.15 + 0.85 * sum(s[u] / len(nbr[u]) for u in nbr[v]) for v in nodes}
    return s


def brute_sentences(sets, rounds=50):
    n = len(sets)

    def sim(a, b):
        inter = len(set(sets[a]) & set(sets[b]))
        if inter == 0:
            return 0.0
        den = math.log(len(set(sets[a]))) + math.log(len(set(sets[b])))
        return inter / den if den > 0 else 0.0

    w = [[sim(a, b) if a != b else 0.0 for b in range(n)] for a in range(n)]
    out = [sum(row) for row in w]
    s = [1.0] * n
    for _ in range(rounds):
        s = [0.15 + 0.85 * sum(w[j][i] / out[j] * s[j] for j in range(n) if j != i and out[j] > 0) for i in range(n)]
    return s


def test_word_rank_matches_brute_force():
    rng = random.Random(3)
    for _ in range(30):
        words = [f"w{rng.randint(0, 12)}" for _ in range(rng.randint(0, 60))]
        expect = brute_words(words)
        got = textrank.rank_words(words, 10)
        assert len(got) == min(10, len(expect))
        for rank, word, score in got:
            assert math.isclose(score, expect[word], rel_tol=1e-9)
        ordered = sorted(expect, key=lambda w: (-round(expect[w], 9), w))[:10]
        assert [w for _, w, _ in got] == ordered


def test_sentence_rank_matches_brute_force():
    rng = random.Random(5)
    for _ in range(30):
        sets = [sorted({f"w{rng.randint(0, 9)}" for _ in range(rng.randint(0, 6))}) for _ in range(rng.randint(1, 15))]
        expect = brute_sentences(sets)
        got = textrank.rank_sentences(sets, 3)
        for rank, pos, score in got:
            assert math.isclose(score, expect[pos], rel_tol=1e-9, abs_tol=1e-12)
        ordered = sorted(range(len(sets)), key=lambda i: (-round(expect[i], 9), i))[:3]
        assert [p for _, p, _ in got] == ordered


import pytest


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_document_queries_match_brute_force(spark, data_root, scale):
    """The keyword and summary queries over real articles, against brute force from the raw tables."""
    small = f"{data_root}/{scale}"
    import regex

    from tests.test_keywords import brute_fmm
    from wharf.plans import text

    lexicon = [r.word for r in spark.read.parquet(f"{small}/lexicon_words.parquet").collect()]
    stops = set(r.word for r in spark.read.parquet(f"{small}/stop_words.parquet").collect())
    articles = [(r.doc_id, r.body) for r in spark.read.parquet(f"{small}/articles.parquet").collect()]

    def candidates(s):
        kept = brute_fmm(s, lexicon, stops)
        return kept.split(" ") if kept else []

    def sentences(b):
        parts = regex.findall(r"[^。！？.!?]*[。！？.!?]|[^。！？.!?]+", b)
        return [t for t in (regex.sub(r"^[\s\p{Z}]+|[\s\p{Z}]+$", "", p) for p in parts) if t]

    kw = {}
    for r in text.document_keywords(spark, small).collect():
        kw.setdefault(r.doc_id, []).append((r.rank, r.word, r.score))
    sm = {}
    for r in text.document_summary(spark, small).collect():
        sm.setdefault(r.doc_id, []).append((r.rank, r.position, r.score))
    checked = 0
    for doc_id, body in articles:
        if not body:
            assert doc_id not in sm
            continue
        words = candidates(body)
        scores = brute_words(words)
        expect = sorted(scores, key=lambda w: (-round(scores[w], 9), w))[:10]
        assert [w for _, w, _ in sorted(kw.get(doc_id, []))] == expect
        for _, w, s in kw.get(doc_id, []):
            assert math.isclose(s, scores[w], rel_tol=1e-9)
        sents = sentences(body)
        sets = [sorted(set(candidates(s))) for s in sents]
        ss = brute_sentences(sets) if sets else []
        best = sorted(range(len(sents)), key=lambda i: (-round(ss[i], 9), i))[:3]
        assert [p for _, p, _ in sorted(sm.get(doc_id, []))] == best
        checked += 1
    assert checked > 10
