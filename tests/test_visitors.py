"""Profiles, active days, interests, value grades and recommendations against brute force."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.test_commerce import day, number, usable
from wharf.plans import audience, ingest, recommend, visitors, warehouse
from wharf.plans.workspace import fresh_dir

COLUMNS = ["cookieid", "account", "osName", "manufacture", "appVer", "release_ch", "province", "city", "eventType", "commit_time", "event", "dt"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, folder):
    placed = ingest.placed_events(ingest.read_lines(spark, folder), ingest.load_dimensions(spark, folder))
    return [r for r in placed.select(*COLUMNS).collect() if usable(r.cookieid)]


def runs_of(days_of: dict[str, set[str]], last: str) -> set[tuple]:
    found = set()
    for visitor, days in days_of.items():
        for start in sorted(days):
            if (date.fromisoformat(start) - timedelta(1)).isoformat() in days:
                continue
            end = date.fromisoformat(start)
            while (end + timedelta(1)).isoformat() in days:
                end += timedelta(1)
            found.add((visitor, min(days), start, visitors.OPEN_END if end.isoformat() == last else end.isoformat()))
    return found


def test_active_ranges(spark, folder, rows):
    days = defaultdict(set)
    for r in rows:
        days[r.cookieid].add(r.dt)
    found = [tuple(r) for r in audience.visitor_active_ranges(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == runs_of(days, max(map(max, days.values())))


def test_active_days_one_at_a_time(spark):
    """Gaps in the calendar, a day without visitors, and a day that is added twice."""
    draw = random.Random(2)
    days = ["2026-02-27", "2026-02-28", "2026-03-01", "2026-03-04", "2026-03-05", "2026-03-06"]
    active = {d: [f"v{i}" for i in range(30) if draw.random() < 0.5] for d in days} | {"2026-03-05": []}
    history = visitors.ActiveDays(spark, fresh_dir(spark, "active"))
    for i, d in enumerate(days):
        events = spark.createDataFrame([(v,) for v in [*active[d], *active[d][:3], None, "null"]], "cookieid string")
        for _ in range(1 + (i % 2)):
            history.add_day(d, events, days[i - 1] if i else None)
        days_of = defaultdict(set)
        for earlier in days[: i + 1]:
            for v in active[earlier]:
                days_of[v].add(earlier)
        assert {tuple(r) for r in history.ranges(days[: i + 1]).collect()} == runs_of(days_of, d)


def spending(rows) -> dict[str, tuple]:
    amounts, last = defaultdict(dict), {}
    for r in rows:
        if r.eventType == "submit_order" and r.event.get("orderId") is not None:
            held = amounts[r.cookieid]
            held[r.event["orderId"]] = max(held.get(r.event["orderId"], float("-inf")), number(r.event.get("amount")) if number(r.event.get("amount")) is not None else float("-inf"))
            last[r.cookieid] = max(last.get(r.cookieid, r.commit_time), r.commit_time)
    return {v: (last[v], len(o), sum(a for a in o.values() if a > float("-inf"))) for v, o in amounts.items()}


def test_profiles(spark, folder, rows):
    category = {r.url: r.urlct for r in warehouse.url_category(spark, folder).collect()}
    bought, mine = spending(rows), defaultdict(list)
    for r in rows:
        mine[r.cookieid].append(r)
    found = {r.cookieid: r for r in audience.visitor_profile(spark, folder).collect()}
    assert found.keys() == mine.keys()
    for visitor, own in mine.items():
        got = found[visitor]
        for c in ["account", "osName", "manufacture", "appVer", "release_ch"]:
            assert got[c] == max(((r.commit_time, r[c]) for r in own if usable(r[c])), default=(0, None))[1]
        homes = Counter((r.province, r.city) for r in own if r.province.strip())
        assert (got.province, got.city) == min(((-n, h) for h, n in homes.items()), default=(0, (None, None)))[1]
        views = Counter(category[r.event["url"]] for r in own if r.eventType == "pg_view" and r.event.get("url") is not None)
        assert (got.page_views, got.urlct) == (sum(views.values()), min(((-n, c) for c, n in views.items()), default=(0, None))[1])
        days = {day(r.commit_time) for r in own}
        assert (got.first_day, got.last_day, got.active_days, got.events) == (min(days), max(days), len(days), len(own))
        assert got.orders == bought.get(visitor, (0, 0, 0))[1] and got.spend == pytest.approx(bought.get(visitor, (0, 0, 0))[2])


def test_value_tiers(spark, folder, rows):
    bought = {v: (t, n, round(s, 6)) for v, (t, n, s) in spending(rows).items()}
    found = {r.cookieid: (r.recency, r.frequency, r.monetary) for r in audience.visitor_value_tiers(spark, folder).collect()}
    assert found == {v: tuple(1 + 5 * sum(o[i] < own[i] for o in bought.values()) // len(bought) for i in range(3)) for v, own in bought.items()}


def test_interests(spark, folder, rows):
    keywords = {r.title: r.title_kwds for r in warehouse.title_keywords_lexicon(spark, folder).collect()}
    last = date.fromisoformat(max(r.dt for r in warehouse._placed(spark, folder).select("dt").distinct().collect()))
    weights = defaultdict(Counter)
    for r in rows:
        if r.eventType == "pg_view" and r.event.get("title") is not None:
            for w in filter(None, keywords[r.event["title"]].split(" ")):
                weights[r.cookieid][w] += 0.5 ** ((last - date.fromisoformat(r.dt)).days / 7)
    expected = {(v, i): (w, pytest.approx(x)) for v, own in weights.items() for i, (w, x) in enumerate(sorted(own.items(), key=lambda e: (-round(e[1], 9), e[0]))[:10], 1)}
    assert {(r.cookieid, r.rank): (r.keyword, r.weight) for r in audience.visitor_interest_keywords(spark, folder).collect()} == expected


# ---------------------------------------------------------------- recommendations


def items_of(rows) -> dict[str, set[str]]:
    has = defaultdict(set)
    for r in rows:
        if r.eventType in ("add_cart", "collect", "share", "thumb_up") and r.event.get("itemId") is not None:
            has[r.cookieid].add(r.event["itemId"])
        if r.eventType == "pg_view" and "/item/" in (r.event.get("url") or ""):
            rest = r.event["url"].split("/item/", 1)[1]
            digits = rest[: next((i for i, c in enumerate(rest) if c not in "0123456789"), len(rest))]
            if digits:
                has[r.cookieid].add(digits)
    return has


def recommended(has: dict[str, set[str]]) -> dict[tuple, tuple]:
    holders = defaultdict(set)
    for v, items in has.items():
        for i in items:
            holders[i].add(v)
    similar = {}
    for a in holders:
        near = [(-len(holders[a] & holders[b]) / len(holders[a] | holders[b]), b) for b in {b for v in holders[a] for b in has[v]} - {a}]
        similar[a] = sorted(near)[:20]
    found = {}
    for v, items in has.items():
        scores = Counter()
        for a in sorted(items):
            for s, b in similar[a]:
                if b not in items:
                    scores[b] -= s
        for rank, (b, s) in enumerate(sorted(scores.items(), key=lambda e: (-round(e[1], 9), e[0]))[:10], 1):
            found[v, rank] = (b, pytest.approx(s))
    return found


def test_recommendations(spark, folder, rows):
    found = {(r.cookieid, r.rank): (r.item, r.score) for r in audience.item_recommendations(spark, folder).collect()}
    assert found and found == recommended(items_of(rows))


@pytest.mark.parametrize("part", [3, 1000])
def test_recommendations_when_a_visitor_has_everything(spark, part):
    draw = random.Random(5)
    has = {f"v{i}": {str(draw.randrange(60)) for _ in range(draw.randrange(1, 9))} for i in range(80)} | {"crawler": {str(i) for i in range(60)}}
    table = spark.createDataFrame([(v, i) for v, items in has.items() for i in items], "cookieid string, item string")
    found = recommend.recommend(table, recommend.similar_items(table, part_items=part)).collect()
    assert {(r.cookieid, r.rank): (r.item, r.score) for r in found} == recommended(has)


def test_recommendations_with_a_busy_visitor(spark):
    """Two hundred million pairs of one visitor's items are counted, not stored."""
    has = spark.range(20_000).select(F.lit("busy").alias("cookieid"), F.format_string("%05d", "id").alias("item"))
    found = recommend.similar_items(has).groupBy("similarity").agg(F.count("*").alias("n"), F.max("other").alias("last")).collect()
    assert found == [(1.0, 20 * 20_000, "00020")]


def test_items_of_one_visitor_are_not_compared_in_pairs(spark):
    """Ninety thousand million pairs would take hours to count."""
    has = spark.range(300_000).select(F.lit("busy").alias("cookieid"), F.format_string("%06d", "id").alias("item"))
    found = recommend.similar_items(has).groupBy("similarity").agg(F.count("*").alias("n"), F.max("other").alias("last")).collect()
    assert found == [(1.0, 20 * 300_000, "000020")]


@pytest.mark.parametrize("part", [40, 100_000])
def test_similar_items_with_one_or_more_visitors(spark, part):
    draw = random.Random(7)
    has = {f"v{i}": {str(draw.randrange(60)) for _ in range(draw.randrange(1, 9))} | {f"{i}-{j}" for j in range(draw.choice([0, 3, 40]))} for i in range(40)}
    table = spark.createDataFrame([(v, i) for v, items in has.items() for i in items], "cookieid string, item string")
    found = recommend.recommend(table, recommend.similar_items(table, part_items=part)).collect()
    assert {(r.cookieid, r.rank): (r.item, r.score) for r in found} == recommended(has)


def test_backtest(spark, folder, rows):
    past = items_of([r for r in rows if r.dt <= "2026-03-10"])
    new = {v: items - past[v] for v, items in items_of([r for r in rows if r.dt > "2026-03-10"]).items() if past.get(v) and items - past[v]}
    similar = recommended(past)
    holders = Counter(i for items in past.values() for i in items)
    order = sorted(holders, key=lambda i: (-holders[i], i))
    expected = {}
    for k in range(1, 11):
        lists = {"similar": {v: [similar[v, r][0] for r in range(1, k + 1) if (v, r) in similar] for v in new}, "popular": {v: [i for i in order if i not in past[v]][:k] for v in new}}
        for method, given in lists.items():
            total, hits = sum(map(len, given.values())), sum(len(new[v] & set(g)) for v, g in given.items())
            wanted = sum(map(len, new.values()))
            expected[method, k] = (len(new), total, hits, hits / total if total else None, hits / wanted if wanted else None)
    assert {(r.method, r.k): tuple(r)[2:] for r in audience.recommendation_backtest(spark, folder).collect()} == expected


def ranked_right(scores: list[tuple[float, bool]]) -> float:
    """The area under the ROC curve: how often a visitor who returned scores above one who did not."""
    good, bad = ([s for s, back in scores if back is side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def test_return_scores(spark, medium):
    """As good as counting rows, near the true share, and untouched by what happens later."""
    events = warehouse._placed(spark, medium).select("cookieid", "dt").cache()
    found = {r.cookieid: r.score for r in visitors.return_scores(events, "2026-03-10").collect()}
    rows = [r for r in events.collect() if usable(r.cookieid)]
    counts = Counter(r.cookieid for r in rows if "2026-03-04" <= r.dt <= "2026-03-10")
    back = {r.cookieid for r in rows if "2026-03-11" <= r.dt <= "2026-03-13"}
    assert found.keys() == counts.keys() and all(0 <= s <= 1 for s in found.values())
    assert ranked_right([(s, v in back) for v, s in found.items()]) > ranked_right([(n, v in back) for v, n in counts.items()]) - 0.03
    assert sum(found.values()) / len(found) == pytest.approx(len(back & found.keys()) / len(found), abs=0.05)
    again = {r.cookieid: r.score for r in visitors.return_scores(events.where("dt <= '2026-03-10'").repartition(3), "2026-03-10").collect()}
    assert again == pytest.approx(found, abs=1e-4)


def test_return_scores_after_an_observed_query(spark):
    """A session that has observed a query still scores; whoever was often there is likelier to return."""
    watched = Observation()
    spark.range(3).observe(watched, F.count("*").alias("n")).collect()
    assert watched.get["n"] == 3
    daily = [(f"often{i}", f"2026-03-{d:02d}") for i in range(5) for d in range(1, 11)]
    once = [(f"once{i}", d) for i in range(5) for d in ("2026-03-02", "2026-03-05")]
    events = spark.createDataFrame(daily + once, "cookieid string, dt string")
    found = {r.cookieid: r.score for r in visitors.return_scores(events, "2026-03-10").collect()}
    assert len(found) == 10 and all((s > 0.5) == v.startswith("often") for v, s in found.items())


def test_return_scores_without_a_past(spark):
    events = spark.createDataFrame([("a", "2026-03-10"), (None, "2026-03-10")], "cookieid string, dt string")
    assert visitors.return_scores(events, "2026-03-10").collect() == [("a", 0.5)]
