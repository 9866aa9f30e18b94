"""Attribution, funnel and category flow against brute force over collected events."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from wharf.plans import commerce, ingest, warehouse

START = 1_773_000_000_000
HOUR = 3_600_000


def day(ms):
    return (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms, hours=8)).strftime("%Y-%m-%d")


def usable(cookie):
    return cookie not in (None, "", " ", "　", "null")


def number(text):
    try:
        return float(text) if text is not None and text.strip() == text and text.lower() not in ("nan", "inf", "infinity") else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def drawn(spark):
    """Made-up events of few visitors, with many equal times and repeated rows."""
    draw = random.Random(11)
    rows = []
    for _ in range(4000):
        kind = draw.choice(["pg_view", "pg_view", "add_cart", "submit_order", "ad_click", "ad_show", "search", "PG_VIEW"])
        when = START + draw.choice([draw.randrange(40) * HOUR // 2, draw.randrange(300) * HOUR, 168 * HOUR + draw.randrange(-2, 3)])
        event = {"url": draw.choice([f"u{draw.randrange(6)}", "u/item/7?x=/item/8", "u/item/x/item/9"]), "keyword": draw.choice([None, "red shoes red", "数据仓库 x", "the"]), "resultCount": draw.choice(["0", "0.0", "12", None, "none"]), "orderId": draw.choice([None, "o1", "o2", f"o{draw.randrange(90)}"]), "amount": draw.choice(["1.5", "20", "x", None]),
                 "adId": draw.choice([None, "a1", "a2", "b"]), "slot": draw.choice([None, "top", "end"])}
        rows.append((draw.choice([None, "", "null", "c1", "c2", "c3", "c4", "crawler", "crawler"]), kind, when, event))
    rows += [("edge", "ad_click", START, {"adId": "a"}), ("edge", "submit_order", START + 168 * HOUR, {"orderId": "on time"}), ("edge", "submit_order", START + 168 * HOUR + 1, {"orderId": "late"})]
    rows += rows[:200]
    return spark.createDataFrame(rows, "cookieid string, eventType string, commit_time long, event map<string,string>")


@pytest.fixture(scope="module", params=["drawn", "sf0.001", "odd"])
def ods(request, spark, data_root, drawn):
    if request.param == "drawn":
        return drawn
    folder = f"{data_root}/{request.param}"
    return ingest.placed_events(ingest.read_lines(spark, folder), ingest.load_dimensions(spark, folder)).select(*drawn.columns)


def events(ods):
    return [(r.cookieid, r.eventType, r.commit_time, r.event) for r in ods.collect()]


def test_orders_are_credited_to_the_last_click(ods):
    first, clicks = {}, defaultdict(list)
    low = ("",)
    for cookie, kind, t, e in events(ods):
        if kind == "submit_order" and e.get("orderId") is not None:
            amount = number(e.get("amount"))
            best = first.get((cookie, e["orderId"]))
            if best is None or (-t, -1e99 if amount is None else amount) > best[0]:
                first[cookie, e["orderId"]] = ((-t, -1e99 if amount is None else amount), t, amount)
        if kind == "ad_click" and e.get("adId") is not None:
            clicks[cookie].append(((t, e["adId"], low if e.get("slot") is None else (e["slot"], 1)), (e["adId"], e.get("slot"), t)))
    expected = []
    for (cookie, order), (_, t, amount) in first.items():
        near = [c for c in clicks[cookie] if usable(cookie) and t - 604_800_000 <= c[0][0] <= t]
        expected.append((cookie, order, t, amount, *(max(near)[1] if near else (None, None, None))))
    assert expected
    found = [tuple(r) for r in commerce.attributed_orders(ods).select("cookieid", "order_id", "order_time", "amount", "ad_id", "slot", "click_time").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_funnel_steps_follow_each_other(ods):
    times = defaultdict(list)
    for cookie, kind, t, _ in events(ods):
        if usable(cookie):
            times[day(t), cookie, kind].append(t)
    reached = Counter()
    for d, cookie, kind in list(times):
        if kind != "pg_view":
            continue
        at = min(times[d, cookie, kind])
        reached[d, 1] += 1
        for step, name in ((2, "add_cart"), (3, "submit_order")):
            later = [t for t in times.get((d, cookie, name), []) if t >= at]
            if not later:
                break
            at = min(later)
            reached[d, step] += 1
    expected = {(d, s): (k, reached[d, s], reached[d, s] / reached[d, 1]) for d in {d for d, _ in reached} for s, k in enumerate(["pg_view", "add_cart", "submit_order"], 1)}
    assert {(r.dateStr, r.step): (r.eventType, r.visitors, r.rate) for r in commerce.purchase_funnel(ods).collect()} == expected


def test_moves_between_categories(spark, ods):
    rules = spark.createDataFrame([("u1", "A"), ("u2", "A"), ("u3", "B"), ("http", "C"), ("https://m", "D")], "prefix string, ct string")
    category = {u: c for u, c in warehouse.urls.url_categories(commerce.page_views(ods), rules).collect()}
    views = defaultdict(set)
    for cookie, kind, t, e in events(ods):
        if usable(cookie) and kind == "pg_view" and e.get("url") is not None:
            views[cookie].add((t, e["url"]))
    moves = Counter()
    for seen in views.values():
        visits = []
        for t, url in sorted(seen):
            if not visits or t - visits[-1][-1][0] > 1_800_000:
                visits.append([])
            visits[-1].append((t, category[url]))
        for visit in visits:
            stations = [None, *(c for _, c in visit), None]
            moves.update((day(visit[0][0]), a, b) for a, b in zip(stations, stations[1:]))
    assert {(r.dateStr, r.from_ct, r.to_ct): r.moves for r in commerce.category_flow(ods, rules).collect()} == moves


def test_advertisements(ods):
    seen, credited = set(), defaultdict(list)
    for cookie, kind, t, e in events(ods):
        if kind in ("ad_show", "ad_click") and e.get("adId") is not None:
            seen.add((day(t), e["adId"], kind, cookie, t, e.get("slot")))
    for r in commerce.attributed_orders(ods).where("ad_id IS NOT NULL").collect():
        credited[day(r.click_time), r.ad_id].append(r.amount or 0)
    expected = {}
    for key in {s[:2] for s in seen}:
        shows, clicks = ([s for s in seen if s[:3] == (*key, kind)] for kind in ("ad_show", "ad_click"))
        reach = len({s[3] for s in shows} - {None})
        expected[key] = (len(shows), len(clicks), reach, len(clicks) / len(shows) if shows else None, len(credited[key]), pytest.approx(sum(credited[key])))
    found = commerce.ad_performance(ods).collect()
    assert {(r.dateStr, r.ad_id): tuple(r)[2:] for r in found} == expected
    assert sum(r.orders for r in found) == sum(map(len, credited.values()))


def test_search_words(spark, data_root, ods):
    stop_words, lexicon = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("stop_words", "lexicon_words"))
    searches, views = defaultdict(set), defaultdict(list)
    for cookie, kind, t, e in events(ods):
        if usable(cookie) and kind == "search" and e.get("keyword") is not None:
            searches[cookie].add((t, e["keyword"], e.get("resultCount")))
        if usable(cookie) and kind == "pg_view" and "/item/" in (e.get("url") or "") and e["url"].split("/item/", 1)[1][:1] in tuple("0123456789"):
            views[cookie].append(t)
    titles = spark.createDataFrame([({"title": k},) for own in searches.values() for _, k, _ in own], "event map<string,string>")
    words = {r.title: set(filter(None, r.title_kwds.split(" "))) for r in commerce.title_keyword_table(titles, stop_words, lexicon).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for cookie, own in searches.items():
        for t, keyword, results in own:
            until = min((s for s, *_ in own if s > t), default=1 << 62)
            followed = any(t < v <= t + 1_800_000 and v < until for v in views[cookie])
            for word in words[keyword]:
                expected[word] = [a + b for a, b in zip(expected[word], (1, followed, number(results) == 0))]
    found = {r.word: [r.searches, r.followed, r.no_results] for r in commerce.search_outcomes(ods, stop_words, lexicon).collect()}
    assert found == expected and found
