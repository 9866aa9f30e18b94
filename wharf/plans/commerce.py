"""Orders, advertisements and the way to them: attribution, purchase funnel and category flow.

All inputs are ODS rows.  Reports on visitors leave out rows whose ``cookieid`` is NULL, blank or
the text ``null``.  Repeated events change nothing, except where a report counts page views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import local_date
from wharf.functions.numbers import decimal_or_null
from wharf.functions.strings import is_usable
from wharf.operators import urls
from wharf.operators.keywords import split_keywords, title_keyword_table
from wharf.operators.timeline import latest_before
from wharf.plans.reports import SHANGHAI
from wharf.plans.traffic import PAGE_VIEW, page_views
from wharf.plans.workspace import materialize

ORDER, CLICK, SHOW, CART, SEARCH = "submit_order", "ad_click", "ad_show", "add_cart", "search"
FUNNEL = (PAGE_VIEW, CART, ORDER)
CREDIT_MS = 7 * 24 * 3_600_000
VISIT_GAP_MS = 1_800_000


def field(name: str) -> Column:
    """A property of the event."""
    return F.col("event").getItem(name)


def viewed_item() -> Column:
    """The item number in a page's URL: digits directly after the first ``/item/``; NULL without."""
    return F.nullif(F.regexp_extract(field("url"), "(?s)^.*?/item/([0-9]*)", 1), F.lit(""))


def order_rows(ods: DataFrame) -> DataFrame:
    """``cookieid, order_id, commit_time, amount`` of every row that submits an order."""
    found = ods.where((F.col("eventType") == ORDER) & field("orderId").isNotNull())
    return found.select("cookieid", field("orderId").alias("order_id"), "commit_time", decimal_or_null(field("amount")).alias("amount"))


def orders(ods: DataFrame) -> DataFrame:
    """Each order once, with its first time and the greatest amount at that time."""
    # ~t falls as t rises, and unlike -t fits for every t.
    first = F.max(F.struct(F.bitwise_not("commit_time").alias("early"), "amount")).alias("first")
    found = order_rows(ods).groupBy("cookieid", "order_id").agg(first)
    return found.select("cookieid", "order_id", F.bitwise_not("first.early").alias("order_time"), "first.amount")


def attributed_orders(ods: DataFrame) -> DataFrame:
    """Each order with the last advertisement its visitor clicked in the seven days up to it.

    Orders and clicks share one timeline, on which each order looks back to the latest click; no
    click meets more than that.  Clicks at the time of the order count.
    """
    kept = materialize(ods.where(F.col("eventType").isin(ORDER, CLICK)).select("cookieid", "eventType", "commit_time", "event"), "orders-and-clicks")
    placed = orders(kept)
    click = F.struct(F.col("commit_time").alias("time"), field("adId").alias("ad_id"), field("slot").alias("slot"))
    clicks = kept.where((F.col("eventType") == CLICK) & field("adId").isNotNull()).select("cookieid", click.alias("click")).distinct()
    line = (
        placed.where(is_usable("cookieid"))
        .select("cookieid", F.col("order_time").alias("time"), F.lit(1).alias("is_order"), "order_id", "amount", F.lit(None).cast("struct<time:bigint,ad_id:string,slot:string>").alias("click"))
        .unionByName(clicks.where(is_usable("cookieid")).select("cookieid", "click.time", F.lit(0).alias("is_order"), F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("double").alias("amount"), "click"))
    )
    seen = latest_before(line, "cookieid", "time", ["is_order", "click", "order_id"], F.col("click"), "last").where("is_order = 1")
    recent = F.try_subtract("time", "last.time") <= CREDIT_MS
    credited = seen.select("cookieid", "order_id", F.col("time").alias("order_time"), "amount", *(F.when(recent, F.col(f"last.{c}")).alias(n) for c, n in (("ad_id", "ad_id"), ("slot", "slot"), ("time", "click_time"))))
    nameless = placed.where(~is_usable("cookieid"))
    return credited.unionByName(nameless, allowMissingColumns=True)


def purchase_funnel(ods: DataFrame, tz: str = SHANGHAI, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per local day, how many visitors reach each step in order, and their share of the first step's.

    A visitor reaches a step at the earliest event of its type that is not before the step before.
    Each step is a minimum per visitor and day, so it merges within tasks before any shuffle.
    """
    chosen = ods.where(F.col("eventType").isin(*steps) & is_usable("cookieid"))
    events = materialize(chosen.select(local_date(F.col("commit_time"), tz).alias("dateStr"), "cookieid", "eventType", "commit_time").where("dateStr IS NOT NULL"), "steps")
    reached = None
    counts = []
    for number, step in enumerate(steps, 1):
        own = events.where(F.col("eventType") == step)
        if reached is not None:
            own = own.join(reached, ["dateStr", "cookieid"]).where(F.col("commit_time") >= F.col("reached"))
        reached = materialize(own.groupBy("dateStr", "cookieid").agg(F.min("commit_time").alias("reached")), "reached")
        counts.append(reached.groupBy("dateStr").agg(F.count("*").alias(f"n{number}")))
    days = counts[0]
    for more in counts[1:]:
        days = days.join(more, "dateStr", "left")
    rows = [F.struct(F.lit(i).alias("step"), F.lit(s).alias("eventType"), F.coalesce(f"n{i}", F.lit(0)).cast("long").alias("visitors")) for i, s in enumerate(steps, 1)]
    return days.select("dateStr", "n1", F.inline(F.array(*rows))).select("dateStr", "step", "eventType", "visitors", (F.col("visitors") / F.col("n1")).alias("rate"))


def category_flow(ods: DataFrame, rules: DataFrame, tz: str = SHANGHAI, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Moves between the URL categories of successive page views, with where visits begin and end.

    A silence longer than ``gap_ms`` ends a visit.  A visit's first move comes from NULL and its
    last one goes to NULL; all of them count on the local day of its first view.
    """
    distinct = page_views(ods).where(is_usable("cookieid")).select("cookieid", "commit_time", "url").distinct()
    views = materialize(urls.categorise(distinct, "url", rules), "views")
    seen = latest_before(views, "cookieid", "commit_time", ["url"], F.struct("commit_time", "urlct"), "previous")
    starts = ~F.coalesce(F.try_subtract("commit_time", "previous.commit_time") <= gap_ms, F.lit(False))
    marked = materialize(seen.select("cookieid", "commit_time", "url", "urlct", starts.alias("starts"), "previous"), "visits")
    begun = latest_before(marked, "cookieid", "commit_time", ["url"], F.when(F.col("starts"), F.struct("commit_time")), "visit", and_own=True)
    begun = latest_before(begun, "cookieid", "commit_time", ["url"], F.col("visit"), "visit_before")
    nothing = F.lit(None).cast("string")

    def move(visit: str, origin: Column, target: Column) -> Column:
        return F.struct(F.col(f"{visit}.commit_time").alias("start"), origin.alias("from_ct"), target.alias("to_ct"))

    # The view that starts a visit also ends the one before; a visitor's last view ends the last visit.
    here = F.when(F.col("starts"), F.array(move("visit", nothing, F.col("urlct")))).otherwise(F.array(move("visit", F.col("previous.urlct"), F.col("urlct"))))
    ended = F.when(F.col("starts") & F.col("previous").isNotNull(), F.array(move("visit_before", F.col("previous.urlct"), nothing))).otherwise(F.array().cast("array<struct<start:bigint,from_ct:string,to_ct:string>>"))
    moves = begun.select(F.inline(F.concat(here, ended)))
    final = begun.groupBy("cookieid").agg(F.max_by(F.struct(F.col("visit.commit_time").alias("start"), F.col("urlct").alias("from_ct")), F.struct("commit_time", "url")).alias("last"))
    exits = final.select("last.start", "last.from_ct", nothing.alias("to_ct"))
    return moves.unionByName(exits).groupBy(local_date(F.col("start"), tz).alias("dateStr"), "from_ct", "to_ct").agg(F.count("*").alias("moves"))


def ad_performance(ods: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Per local day and advertisement: how often it was shown and clicked, and what its clicks led to.

    Orders count on the day of the click that they are credited to.
    """
    kinds = [SHOW, CLICK, ORDER]
    events = materialize(ods.where(F.col("eventType").isin(kinds)).select("cookieid", "eventType", "commit_time", "event"), "ad-events")
    seen = events.where(F.col("eventType").isin(SHOW, CLICK) & field("adId").isNotNull()).select("eventType", "cookieid", "commit_time", field("adId").alias("ad_id"), field("slot").alias("slot")).distinct()
    shown = F.col("eventType") == SHOW
    # Per visitor first, so that counting distinct visitors needs no second copy of the rows.
    each = seen.groupBy(local_date(F.col("commit_time"), tz).alias("dateStr"), "ad_id", "cookieid").agg(F.count_if(shown).alias("shows"), F.count_if(~shown).alias("clicks"))
    counts = each.groupBy("dateStr", "ad_id").agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"), F.count_if((F.col("shows") > 0) & F.col("cookieid").isNotNull()).alias("reach"))
    credited = attributed_orders(events).where("ad_id IS NOT NULL").groupBy(local_date(F.col("click_time"), tz).alias("_day"), F.col("ad_id").alias("_ad")).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    joined = counts.join(credited, F.col("dateStr").eqNullSafe(F.col("_day")) & (F.col("ad_id") == F.col("_ad")), "left")
    return joined.select(
        "dateStr", "ad_id", "shows", "clicks", "reach", F.try_divide("clicks", "shows").alias("click_rate"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def search_outcomes(ods: DataFrame, stop_words: DataFrame, lexicon: DataFrame, within_ms: int = VISIT_GAP_MS) -> DataFrame:
    """For each search word: searches with it, those that led to an item page, and those without results.

    An item page follows the visitor's latest search before it, if that was at most ``within_ms`` ago.
    """
    events = materialize(ods.where(F.col("eventType").isin(SEARCH, PAGE_VIEW) & is_usable("cookieid")).select("cookieid", "eventType", "commit_time", "event"), "searches-and-views")
    searches = events.where((F.col("eventType") == SEARCH) & field("keyword").isNotNull()).select("cookieid", "commit_time", field("keyword").alias("keyword"), field("resultCount").alias("results")).distinct()
    views = events.where((F.col("eventType") == PAGE_VIEW) & viewed_item().isNotNull()).select("cookieid", "commit_time", F.lit(1).alias("is_view"))
    line = searches.select("cookieid", "commit_time", F.lit(0).alias("is_view")).unionByName(views).distinct()
    looked = latest_before(line, "cookieid", "commit_time", ["is_view"], F.when(F.col("is_view") == 0, F.col("commit_time")), "searched").where("is_view = 1")
    # A search at the very time of the page has ended the one before, and the page is not later than it.
    led = looked.where(F.try_subtract("commit_time", "searched").between(1, within_ms)).select("cookieid", F.col("searched").alias("commit_time"), F.lit(1).alias("led")).distinct()
    told = searches.join(led, ["cookieid", "commit_time"], "left").groupBy("keyword").agg(F.count("*").alias("searches"), F.count("led").alias("followed"), F.count_if(decimal_or_null(F.col("results")) == 0).alias("no_results"))
    told = materialize(told, "keywords")
    words = title_keyword_table(told.select(F.create_map(F.lit("title"), "keyword").alias("event")), stop_words, lexicon)
    each = told.join(words, F.col("keyword") == F.col("title")).where("title_kwds != ''").select(F.explode(F.array_distinct(split_keywords(F.col("title_kwds")))).alias("word"), "searches", "followed", "no_results")
    return each.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("searches", "followed", "no_results")))
