"""The most frequent keyword pairs, over titles made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from wharf.plans import reports


def views(spark, titles):
    rows = [("pg_view", {"title_kwds": t}) for t in titles]
    return spark.createDataFrame(rows, "eventType string, event map<string,string>")


def test_pairs_equal_a_plain_count(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    titles = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(30)], k=draw.randrange(1, 7))) for _ in range(400)]
    counts = Counter(p for t in titles for p in combinations(sorted(set(t.split(" "))), 2))
    for k, limit in [(1, 10_000), (7, 10_000), (7, 3), (1_000, 10_000)]:
        got = [tuple(r) for r in reports.keyword_cooccurrence(views(spark, titles), k, limit).collect()]
        assert sorted(got, key=lambda r: (-r[2], r[:2])) == [(*p, n) for p, n in sorted(counts.items(), key=lambda c: (-c[1], c[0]))][:k]
    assert reports.keyword_cooccurrence(views(spark, []), 3).count() == 0


def test_rare_words_of_a_long_title_make_no_pairs(spark):
    # 200 million pairs, more than one row can hold.
    long_title = " ".join(f"rare{i}" for i in range(20_000))
    found = reports.keyword_cooccurrence(views(spark, ["red shoe", "red shoe sale", long_title]), 1).collect()
    assert [tuple(r) for r in found] == [("red", "shoe", 2)]
