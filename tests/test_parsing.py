import json

from pyspark.sql import functions as F

from wharf.functions.dates import local_date
from wharf.operators import parsing


def payload(**over):
    """A made-up event payload for the tests, with fields overridable."""
    base = {
        "u": {
            "cookieid": "c1", "account": "a1", "sessionId": "s1",
            "phone": {"imei": "i1", "osName": "android", "osVer": "9", "resolution": "1x1",
                      "androidId": "n1", "manufacture": "acme", "deviceId": "d1"},
            "app": {"appid": "shop", "appVer": "1.0", "release_ch": "store", "promotion_ch": "ad"},
            "loc": {"areacode": "1", "longtitude": 121.4737, "latitude": 31.2304, "carrier": "x", "netType": "WIFI"},
        },
        "logType": "pg_view",
        "commit_time": 1560528000000,
        "event": {"url": "https://a.example/x", "title": "phones are a bargain"},
    }
    for k, v in over.items():
        base[k] = v
    return base


def line(obj=None, raw=None):
    text = raw if raw is not None else json.dumps(obj, ensure_ascii=False)
    return "2026-03-01 00:00:00 [collector-01] INFO --> " + text


def classify(spark, values):
    df = spark.createDataFrame([("2026-03-01", "f", v) for v in values], "log_day string, source_file string, value string")
    return parsing.classify_lines(df).orderBy(F.monotonically_increasing_id())


def test_reject_reasons(spark):
    no_loc = payload()
    del no_loc["u"]["loc"]
    no_ids = payload()
    no_ids["u"].update(cookieid="null", account="", sessionId="\t")
    no_ids["u"]["phone"].update(imei=None, androidId="　", deviceId=None)
    far = payload()
    far["u"]["loc"]["latitude"] = 95
    nan = payload()
    nan["u"]["loc"]["latitude"] = "NaN"
    text_lat = payload()
    text_lat["u"]["loc"]["latitude"] = "abc"
    no_time = payload()
    del no_time["commit_time"]
    values = [
        "no delimiter here",
        line(raw='{"u":{"cookieid":"c"'),
        line(raw="[]"),
        line(raw="null"),
        line(raw=""),
        line(no_loc),
        line(payload(event=None)),
        line(no_time),
        line(text_lat),
        line(no_ids),
        line(far),
        line(nan),
        line(payload()),
    ]
    got = [r.reject_reason for r in classify(spark, values).collect()]
    assert got == [
        "no_delimiter", "bad_json", "bad_json", "bad_json", "bad_json",
        "missing_field", "missing_field", "missing_field", "missing_field",
        "no_identity", "bad_coordinate", "bad_coordinate", None,
    ]


def test_values(spark):
    quoted = payload()
    quoted["u"]["loc"]["latitude"] = "31.2"
    quoted["u"]["phone"] = {}
    quoted["u"]["cookieid"] = 123
    raw = json.dumps(quoted)[:-1] + ',"event":{"n":1,"o":{"k":[1,2]},"z":null,"t":"a --> b","t":"last"}}'
    raw = raw.replace('"event": {"url": "https://a.example/x", "title": "phones are a bargain"}, ', "")
    r = classify(spark, [line(raw=raw)]).collect()[0]
    assert r.reject_reason is None
    assert r.latitude == 31.2 and r.imei is None and r.cookieid == "123"
    assert r.event == {"n": "1", "o": '{"k":[1,2]}', "z": None, "t": "last"}


def test_delimiter_inside_title(spark):
    obj = payload(event={"title": "a --> b", "url": "u"})
    r = classify(spark, [line(obj)]).collect()[0]
    assert r.reject_reason is None and r.event["title"] == "a --> b"


def test_session_only_identity_is_kept(spark):
    obj = payload()
    obj["u"].update(cookieid=None, account=None)
    obj["u"]["phone"].update(imei=None, androidId=None, deviceId=None)
    assert classify(spark, [line(obj)]).collect()[0].reject_reason is None


def test_accepted_plus_rejected_is_all(spark, medium):
    lines = spark.read.parquet(f"{medium}/event_log_lines.parquet")
    classified = parsing.classify_lines(lines)
    total = lines.count()
    assert parsing.accepted_events(classified).count() + parsing.rejected_lines(classified).count() == total


def test_single_json_parse_in_plan(spark, small):
    lines = spark.read.parquet(f"{small}/event_log_lines.parquet")
    plan = parsing.classify_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_one_complete_object_only(spark):
    whole = json.dumps(payload())
    broken = [whole + " garbage", whole + whole, whole + "," + whole, whole + "}", whole + "]", whole[:-1], "{", '"x"', "5"]
    rows = classify(spark, [line(raw=p) for p in [*broken, f"  {whole} ", "{}"]]).collect()
    assert [r.reject_reason for r in rows] == ["bad_json"] * len(broken) + [None, "missing_field"]


def test_commit_time_must_be_a_whole_time(spark):
    times = ["NaN", "abc", 1e30, "1e12", 1773.5, 10**18]
    rows = classify(spark, [line(payload(commit_time=t)) for t in times]).collect()
    assert [(r.reject_reason, r.commit_time) for r in rows[:3]] == [("missing_field", None)] * 3
    assert [(r.reject_reason, r.commit_time) for r in rows[3:]] == [(None, 10**12), (None, 1773), (None, 10**18)]


def test_numbers_keep_their_text(spark):
    raw = json.dumps(payload()).replace('"appVer": "1.0"', '"appVer": 1.10').replace('"carrier": "x"', '"carrier" : 1e3')
    raw = raw.replace('"title": "phones are a bargain"', '"p": 1.50, "q": {"r": 2.50, "s": "2.50"}, "t": "\\"k\\": 1.50, x", "n": 7')
    row = classify(spark, [line(raw=raw)]).collect()[0]
    assert (row.appVer, row.carrier) == ("1.10", "1e3")
    kept = {k: row.event[k] for k in "pqtn"}
    assert kept == {"p": "1.50", "q": '{"r":2.50,"s":"2.50"}', "t": '"k": 1.50, x', "n": "7"}


def test_far_times_have_no_date(spark):
    times = spark.createDataFrame([(10**18,), (-(10**18),), (0,)], "t long")
    assert [r[0] for r in times.select(local_date(F.col("t"), "Asia/Shanghai")).collect()] == [None, None, "1970-01-01"]


def test_filters_convert_no_numbers(spark):
    """Keeping the accepted lines reads the numbers that the parse has already converted."""
    lines = spark.createDataFrame([("2026-03-01", "f", line(payload()))], "log_day string, source_file string, value string")
    accepted = parsing.accepted_events(parsing.classify_lines(lines))
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    conditions = [step for step in plan.splitlines() if "Filter" in step]
    assert conditions and not any("as double" in step for step in conditions)
    assert plan.count("as double") <= 3  # two coordinates and a time with a fraction
