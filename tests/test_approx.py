"""Approximate reports checked against exact answers within their stated bounds."""

import math

from pyspark.sql import functions as F

from wharf.functions.dates import local_date
from wharf.plans import reports, traffic, warehouse


def test_distinct_cookie_estimates(spark, medium):
    ods = warehouse._ods(spark, medium)
    est = {(r.dateStr, r.province): r.approx_cookies for r in reports.approx_daily_active_cookies(ods).collect()}
    exact = reports.with_local_day(ods, reports.SHANGHAI).groupBy("dateStr", "province").agg(
        F.count_distinct("cookieid").alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        e = est[(r.dateStr, r.province)]
        assert abs(e - r.n) <= (2 if r.n < 40 else 0.05 * r.n)


def test_quantiles_within_rank_tolerance(spark, medium):
    dwd = warehouse._dwd(spark, medium)
    got = {r.dateStr: r for r in reports.approx_views_per_cookie_quantiles(dwd).collect()}
    per_cookie = dwd.filter("cookieid is not null").groupBy("dateStr", "cookieid").count().collect()
    by_day = {}
    for r in per_cookie:
        by_day.setdefault(r.dateStr, []).append(r["count"])
    assert set(by_day) == set(got)
    for day, counts in by_day.items():
        counts.sort()
        n = len(counts)
        tol = max(1, math.ceil(0.01 * n))
        for q, value in [(0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_heavy_urls_bounds(spark, medium):
    views = traffic.page_views(warehouse._ods(spark, medium)).select(
        "url", local_date(F.col("commit_time"), reports.SHANGHAI).alias("dateStr")
    )
    got = reports.heavy_urls(views).collect()
    exact = {(r.dateStr, r.url): r["count"] for r in views.groupBy("dateStr", "url").count().collect()}
    totals = {}
    for (day, _), c in exact.items():
        totals[day] = totals.get(day, 0) + c
    returned = {}
    for r in got:
        returned.setdefault(r.dateStr, set()).add(r.url)
        n = totals[r.dateStr]
        assert abs(r.est_views - exact[(r.dateStr, r.url)]) <= 0.005 * n
        assert exact[(r.dateStr, r.url)] >= 0.01 * n
    for (day, url), c in exact.items():
        if c >= 0.05 * totals[day]:
            assert url in returned.get(day, set())
    assert all(len(v) <= 20 for v in returned.values())
