"""Reports over the ODS and page-view detail tables.

All reports are grouped aggregations with map-side partial aggregation, so a
hot cookie or URL collapses to one partial row per task before the shuffle.
Distinct counts aggregate on the distinct (group, value) pairs first.  Top-k
reports rank in two passes (``wharf.operators.topk``) so no group lands whole
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import day_difference, local_date
from wharf.functions.strings import has_visible_char
from wharf.operators.bounded import TooLarge, small_values
from wharf.operators.keywords import split_keywords
from wharf.operators.topk import top_k, top_k_per_group
from wharf.plans.traffic import PAGE_VIEW
from wharf.plans.workspace import materialize

SHANGHAI = "Asia/Shanghai"


def _views_and_cookies(dwd: DataFrame, keys: list[str]) -> DataFrame:
    return dwd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("cookieid").alias("cookies"),
    )


def daily_traffic_by_category(dwd: DataFrame) -> DataFrame:
    """Page views per local day, URL category and province ("" = unresolved)."""
    return dwd.groupBy("dateStr", "urlct", "province").agg(F.count(F.lit(1)).alias("page_views"))


def daily_page_views_by_province(dwd: DataFrame) -> DataFrame:
    """Page views and distinct cookies per local day, province and city."""
    return _views_and_cookies(dwd, ["dateStr", "province", "city"])


def daily_traffic_by_biz_district(dwd: DataFrame) -> DataFrame:
    """Page views and distinct cookies per local day and (non-empty) business district."""
    return _views_and_cookies(dwd.filter(F.col("biz") != ""), ["dateStr", "biz"])


def channel_daily_traffic(dwd: DataFrame) -> DataFrame:
    """Page views and distinct cookies per local day, release channel and promotion channel."""
    return _views_and_cookies(dwd, ["dateStr", "release_ch", "promotion_ch"])


def with_local_day(ods: DataFrame, tz: str = SHANGHAI, name: str = "dateStr") -> DataFrame:
    """Add the ``yyyy-MM-dd`` local date of ``commit_time`` in zone ``tz`` as ``name``."""
    return ods.withColumn(name, local_date(F.col("commit_time"), tz))


def daily_active_cookies(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Events, distinct cookies and distinct accounts per local day."""
    return with_local_day(ods, tz).groupBy("dateStr").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("cookieid").alias("cookies"),
        F.count_distinct("account").alias("accounts"),
    )


def event_type_daily_counts(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Accepted events per local day and exact event type."""
    return with_local_day(ods, tz).groupBy("dateStr", "eventType").agg(F.count(F.lit(1)).alias("events"))


def device_mix_daily(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Events and distinct cookies per local day, OS, maker and app version."""
    return with_local_day(ods, tz).groupBy("dateStr", "osName", "manufacture", "appVer").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("cookieid").alias("cookies"),
    )


def session_summary(ods: DataFrame) -> DataFrame:
    """Per non-blank session id: events, page views, time span and distinct cookies.

    The duration is NULL if it does not fit a bigint.
    """
    sessions = ods.filter(has_visible_char(F.col("sessionId")))
    agg = sessions.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("eventType") == PAGE_VIEW).alias("page_views"),
        F.min("commit_time").alias("first_ms"),
        F.max("commit_time").alias("last_ms"),
        F.count_distinct("cookieid").alias("cookies"),
    )
    return agg.select(
        "sessionId",
        "events",
        "page_views",
        "first_ms",
        "last_ms",
        F.try_subtract("last_ms", "first_ms").alias("duration_ms"),
        "cookies",
    )


def cookie_retention_cohorts(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Cookies of each first-seen day that are active again ``day_offset`` days later."""
    active = (
        ods.filter(F.col("cookieid").isNotNull())
        .select("cookieid", local_date(F.col("commit_time"), tz).alias("day"))
        .distinct()
    )
    first = active.groupBy("cookieid").agg(F.min("day").alias("cohort_date"))
    joined = active.join(first, "cookieid")
    return joined.groupBy("cohort_date", day_difference(F.col("day"), F.col("cohort_date")).alias("day_offset")).agg(
        F.count(F.lit(1)).alias("cookies")
    )


def hot_cookie_report(ods: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cookies with most events and their share of all ODS rows.

    ODS is scanned once: events per cookie (NULL cookies as one group) are
    written to the shared folder, then both the total and the ranking read
    that much smaller table.
    """
    per_cookie = materialize(ods.groupBy("cookieid").agg(F.count(F.lit(1)).alias("events")), "per_cookie")
    total = per_cookie.agg(F.sum("events")).collect()[0][0] or 0
    named = per_cookie.filter(F.col("cookieid").isNotNull())
    ranked = top_k(named, [F.col("events").desc(), F.col("cookieid").asc()], k)
    share = F.col("events") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select(F.col("rank").cast("int"), "cookieid", "events", share.alias("share"))


def late_event_report(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """ODS rows per folder day and days of lag behind the event's local day."""
    lag = day_difference(F.col("dt"), local_date(F.col("commit_time"), tz))
    return ods.select(F.col("dt").alias("log_day"), lag.alias("lag_days")).groupBy("log_day", "lag_days").agg(
        F.count(F.lit(1)).alias("rows")
    )


def geo_resolution_rate(placed: DataFrame) -> DataFrame:
    """Rows per folder day and placement kind (needs the ``placement`` column of the enrichment)."""
    return placed.groupBy("log_day", "placement").agg(F.count(F.lit(1)).alias("rows"))


def _title_keywords_rows(ods: DataFrame) -> DataFrame:
    kwds = F.col("event").getItem("title_kwds")
    return ods.filter((F.col("eventType") == PAGE_VIEW) & kwds.isNotNull() & (kwds != "")).withColumn("_kwds", kwds)


def keyword_trends_daily(ods: DataFrame, k: int = 20, tz: str = SHANGHAI) -> DataFrame:
    """The ``k`` most frequent title keywords per local day."""
    rows = with_local_day(_title_keywords_rows(ods), tz)
    counts = (
        rows.select("dateStr", F.explode(split_keywords(F.col("_kwds"))).alias("keyword"))
        .groupBy("dateStr", "keyword")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(
        counts, ["dateStr"], [F.col("occurrences").desc(), F.col("keyword").asc()], k, ["keyword"]
    )
    return ranked.select("dateStr", F.col("rank").cast("int"), "keyword", "occurrences")


def keyword_cooccurrence(ods: DataFrame, k: int = 100, inline_limit: int = 10_000) -> DataFrame:
    """The ``k`` keyword pairs found together in most page titles.

    A pair is in no more titles than its rarer word.  The best pairs of the most frequent words
    show how many titles a pair needs, and words in fewer titles are dropped before pairs are made.
    When more than ``inline_limit`` words remain, the pairs of all words are counted.
    """
    words = F.array_sort(F.array_distinct(split_keywords(F.col("_kwds")))).alias("words")
    titles = materialize(_title_keywords_rows(ods).select(words).filter(F.size("words") >= 2), "title-words")
    counts = materialize(titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-titles")
    common = [r["word"] for r in counts.orderBy(F.col("n").desc(), "word").limit(2 * k).collect()]
    found = _best_pairs(_only_words(titles, common), k).collect()
    needed = min(r["titles"] for r in found) if len(found) == k else 1
    try:
        titles = _only_words(titles, small_values(counts.filter(F.col("n") >= needed), "word", inline_limit))
    except TooLarge:
        pass
    return _best_pairs(titles, k)


def _only_words(titles: DataFrame, words: list[str]) -> DataFrame:
    """The ``words`` of each title that are in the list, for titles with at least two of them."""
    return titles.select(F.filter("words", lambda w: w.isin(words)).alias("words")).filter(F.size("words") >= 2)


def _best_pairs(titles: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs of ``words`` (sorted, distinct) that most titles hold.

    Identical keyword sets are counted once first, so a hot title produces its
    pairs once per task rather than once per view.
    """
    sets = titles.groupBy("words").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            F.col("words"),
            lambda a, i: F.transform(
                F.slice(F.col("words"), i + F.lit(2), F.size(F.col("words"))),
                lambda b: F.struct(a.alias("word_a"), b.alias("word_b")),
            ),
        )
    )
    counted = (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b"))
        .agg(F.sum("n").alias("titles"))
    )
    best = top_k(counted, [F.col("titles").desc(), F.col("word_a").asc(), F.col("word_b").asc()], k)
    return best.select("word_a", "word_b", "titles")


def title_keywords_by_category(views_with_category: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent title keywords per URL category.

    Input: page views with ``title_kwds`` and ``urlct``.
    """
    rows = views_with_category.filter(F.col("title_kwds").isNotNull() & (F.col("title_kwds") != ""))
    counts = (
        rows.select("urlct", F.explode(split_keywords(F.col("title_kwds"))).alias("keyword"))
        .groupBy("urlct", "keyword")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(counts, ["urlct"], [F.col("occurrences").desc(), F.col("keyword").asc()], k, ["keyword"])
    return ranked.select("urlct", F.col("rank").cast("int"), "keyword", "occurrences")


def top_urls_per_category_day(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs per local day and category (input: ``dateStr, urlct, url``)."""
    counts = views.groupBy("dateStr", "urlct", "url").agg(F.count(F.lit(1)).alias("page_views"))
    ranked = top_k_per_group(
        counts, ["dateStr", "urlct"], [F.col("page_views").desc(), F.col("url").asc()], k, ["url"]
    )
    return ranked.select("dateStr", "urlct", F.col("rank").cast("int"), "url", "page_views")


def approx_daily_active_cookies(ods: DataFrame, tz: str = SHANGHAI, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per local day and province.

    Each group keeps a fixed-size register array whatever its cardinality, and
    register merging is order-independent.
    """
    return with_local_day(ods, tz).groupBy("dateStr", "province").agg(
        F.approx_count_distinct("cookieid", rsd).alias("approx_cookies")
    )


def approx_views_per_cookie_quantiles(dwd: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of page views per cookie per local day."""
    per_cookie = (
        dwd.filter(F.col("cookieid").isNotNull())
        .groupBy("dateStr", "cookieid")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return per_cookie.groupBy("dateStr").agg(q.alias("q")).select(
        "dateStr",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_urls(views: DataFrame, k: int = 20, min_share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Per local day, up to ``k`` most viewed URLs holding at least ``min_share`` of the day's views.

    Input: ``dateStr, url``.  A mergeable heavy-hitter summary keeps at most
    ``counters`` URLs of a day, however many there are; its counts are off by
    less than 5 / ``counters`` of the day's views.  URLs so close to the share
    that they might lie below it are left out.
    """
    found = F.expr(f"approx_top_k(url, {k}, {counters})").alias("top")
    days = views.groupBy("dateStr").agg(found, F.count("url").alias("_n"))
    urls = days.select("dateStr", "_n", F.inline("top").alias("url", "est_views"))
    return urls.filter(F.col("est_views") >= F.lit(min_share + 5 / counters) * F.col("_n")).select("dateStr", "url", "est_views")
