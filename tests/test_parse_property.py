"""Property: rendering a made-up payload as a log line and parsing it gives the payload back."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wharf.operators import parsing

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12)
ident = st.one_of(st.none(), text)


@st.composite
def payloads(draw):
    event = draw(st.dictionaries(text, st.one_of(st.none(), text), max_size=4))
    return {
        "u": {
            "cookieid": draw(ident), "account": draw(ident), "sessionId": "s-" + draw(text),
            "phone": {"imei": draw(ident), "osName": draw(ident), "osVer": None, "resolution": None,
                      "androidId": draw(ident), "manufacture": draw(ident), "deviceId": draw(ident)},
            "app": {"appid": draw(ident), "appVer": draw(ident), "release_ch": None, "promotion_ch": None},
            "loc": {"areacode": None, "longtitude": draw(st.floats(-180, 180)), "latitude": draw(st.floats(-90, 90)),
                    "carrier": None, "netType": None},
        },
        "logType": draw(text),
        "commit_time": draw(st.integers(0, 2**45)),
        "event": event,
    }


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(payloads(), st.booleans()), min_size=30, max_size=30))
def test_parse_round_trip(spark, cases):
    lines = [("2026-03-01", "f", "prefix --> " + json.dumps(p, ensure_ascii=a)) for p, a in cases]
    df = spark.createDataFrame(lines, "log_day string, source_file string, value string")
    got = parsing.classify_lines(df).orderBy(F.monotonically_increasing_id()).collect()
    for (p, _), r in zip(cases, got):
        assert r.reject_reason is None
        assert r.cookieid == p["u"]["cookieid"] and r.deviceId == p["u"]["phone"]["deviceId"]
        assert r.eventType == p["logType"] and r.commit_time == p["commit_time"]
        assert r.latitude == p["u"]["loc"]["latitude"] and r.longtitude == p["u"]["loc"]["longtitude"]
        assert (r.event or {}) == p["event"]


# Text that looks like keys, numbers and values of a payload.
mixed_text = st.text(alphabet=st.sampled_from(list('":,.[]{}\\ 0125eE-+x')), max_size=14)
number = st.sampled_from(["0", "-3", "1.10", "2.50", "-0.0", "1e3", "12E-5", "31.20e+1"])


def values(inner):
    """JSON texts of arrays and objects around the given ones, without blanks."""
    return st.one_of(
        st.lists(inner, max_size=3).map(lambda v: f"[{','.join(v)}]"),
        st.lists(st.tuples(st.sampled_from(["a", "b:1.5", "c"]), inner), max_size=3, unique_by=lambda e: e[0]).map(
            lambda v: "{" + ",".join(f"{json.dumps(k)}:{x}" for k, x in v) + "}"
        ),
    )


nested = st.recursive(st.one_of(number, st.sampled_from(["true", "null", '"x"', '"-1.50"'])), values, max_leaves=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(mixed_text, mixed_text, nested), min_size=40, max_size=40))
def test_numbers_stay_as_written_and_texts_untouched(spark, cases):
    start = '{"u":{"cookieid":"c","phone":{},"app":{},"loc":{"longtitude":1.50,"latitude":"2.5"}},"commit_time":7,"event":'
    lines = [(i, "f", f'p --> {start}{{"title":{json.dumps(a)}, "x" : {v},{json.dumps("k" + b)}:{json.dumps(b)}}}}}') for i, (a, b, v) in enumerate(cases)]
    got = parsing.classify_lines(spark.createDataFrame(lines, "log_day string, source_file string, value string")).collect()
    for (a, b, v), r in zip(cases, got, strict=True):
        assert r.reject_reason is None and r.longtitude == 1.5
        value = json.loads(v) if v[0] == '"' else None if v == "null" else v
        assert r.event == {"title": a, "x": value, "k" + b: b}


names = st.text(alphabet=st.sampled_from(list("ab ,'城湖é()x\u2028\x85")), min_size=0, max_size=10)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 2**62), names, st.booleans(), st.floats(-180, 180), st.floats(-90, 90)),
                min_size=20, max_size=20))
def test_dump_round_trip(spark, rows):
    from wharf.operators import dump

    lines = []
    for i, (area_id, name, doubled, lng, lat) in enumerate(rows):
        quoted = name.replace("'", "''") if doubled else name.replace("'", "\\'")
        lines.append((f"INSERT INTO `areas` VALUES ({area_id}, '{quoted}', {i}, 'short', 3, 0, "
                      f"1.5, 2.5, 3.5, 4.5, {lng!r}, {lat!r});",))
    df = spark.createDataFrame(lines, "line string")
    got = sorted(tuple(r) for r in dump.area_rows(df).collect())
    assert got == sorted((a, n, i, 3, lng, lat) for i, (a, n, _, lng, lat) in enumerate(rows))


piece = st.text(alphabet=st.sampled_from(list("ab/%_.:")), min_size=0, max_size=5)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(piece, st.one_of(st.none(), st.sampled_from(["X", "Y", "Z"]))), min_size=1, max_size=8),
       st.lists(piece, min_size=1, max_size=25))
def test_longest_prefix_matches_brute_force(spark, rules, url_list):
    from wharf.operators import urls

    best = {}
    for prefix, ct in rules:
        if ct is not None:
            best[prefix] = max(best.get(prefix) or ct, ct)
        else:
            best.setdefault(prefix, None)

    def expect(url):
        hits = [p for p in best if url.startswith(p)]
        if not hits:
            return "其他"
        return best[max(hits, key=len)] or "其他"

    rule_df = urls.rule_dictionary(spark.createDataFrame(rules, "prefix string, ct string"))
    views = spark.createDataFrame([(u,) for u in url_list], "url string")
    for limit in (256, 1):
        got = sorted((r.url, r.urlct) for r in urls.categorise(views, "url", rule_df, max_lengths=limit).collect())
        assert got == sorted((u, expect(u)) for u in url_list)


# Java's Character.isWhitespace: space separators except no-break ones, plus the ASCII controls listed.
JAVA_SPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f               　")
id_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("nul lNUL\t　 x")), max_size=8))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(id_text, id_text, id_text, id_text, id_text, id_text), min_size=30, max_size=30))
def test_identity_rule_matches_brute_force(spark, rows):
    from wharf.functions.strings import has_visible_char, identity_text

    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = [r[0] for r in df.select(has_visible_char(identity_text([F.col(c) for c in "abcdef"]))).collect()]
    expect = []
    for row in rows:
        joined = "".join("null" if v is None else v for v in row).replace("null", "")
        expect.append(any(ch not in JAVA_SPACE for ch in joined))
    assert got == expect


body = st.text(alphabet=st.sampled_from(list("ab 数据。！？.!?\t　 x")), max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(body, min_size=20, max_size=20))
def test_sentences_match_brute_force(spark, bodies):
    import unicodedata

    from wharf.operators import documents

    def strip(s):
        def space(ch):
            return ch in "\t\n\x0b\x0c\r" or unicodedata.category(ch).startswith("Z")

        i, j = 0, len(s)
        while i < j and space(s[i]):
            i += 1
        while j > i and space(s[j - 1]):
            j -= 1
        return s[i:j]

    def split(text):
        out, cur = [], ""
        for ch in text:
            cur += ch
            if ch in "。！？.!?":
                out.append(cur)
                cur = ""
        if cur:
            out.append(cur)
        return [t for t in (strip(s) for s in out) if t]

    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string")
    got = sorted(tuple(r) for r in documents.sentences(df).collect())
    expect = sorted((i, p, s) for i, b in enumerate(bodies) for p, s in enumerate(split(b)))
    assert got == expect
