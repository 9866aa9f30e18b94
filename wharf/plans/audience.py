"""Queries on visitors: profiles, interests, recommendations, orders and ways through the app.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame over all events of the
``event_log_lines`` in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans import commerce, daily, ingest, recommend, traffic, visitors
from wharf.plans.workspace import fresh_dir, materialize
from wharf.sources import tables as T


def _events(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Events with their places; with ``columns``, a stored copy of those columns for several passes."""
    placed = ingest.placed_events(ingest.read_lines(spark, tables_dir), ingest.load_dimensions(spark, tables_dir))
    return materialize(placed.select(*columns), "events") if columns else placed


def order_ad_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the last advertisement its visitor clicked in the seven days before."""
    return commerce.attributed_orders(_events(spark, tables_dir))


def purchase_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per local day who view pages, then fill a cart, then order."""
    return commerce.purchase_funnel(_events(spark, tables_dir))


def page_category_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between URL categories within visits, per local day."""
    return commerce.category_flow(_events(spark, tables_dir), traffic.load_rules(spark, tables_dir))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for each visitor that visitors with shared items touched."""
    return recommend.recommendations(_events(spark, tables_dir), fresh_dir(spark, "similar-items"))


def recommendation_backtest(spark: SparkSession, tables_dir: str, last_past_day: str = "2026-03-10") -> DataFrame:
    """Precision and recall of recommendations from the days up to ``last_past_day`` on later days."""
    events = _events(spark, tables_dir, "cookieid", "eventType", "event", "dt")
    past = F.col("dt") <= last_past_day
    return recommend.backtest(events.where(past), events.where(~past), fresh_dir(spark, "similar-items"))


def visitor_active_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's unbroken runs of active days, from a history that grows day by day."""
    path = fresh_dir(spark, "daily-events")
    placed = ingest.placed_events(ingest.read_lines(spark, tables_dir), ingest.load_dimensions(spark, tables_dir))
    ingest.write_partitions(placed.select("cookieid", "dt"), path, "dt")
    return visitors.active_day_history(spark, spark.read.schema("cookieid string, dt string").parquet(path))


def visitor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visitor: account, device, home, activity, favourite category and spending."""
    columns = ["cookieid", "account", "osName", "manufacture", "appVer", "release_ch", "province", "city", "eventType", "commit_time", "event"]
    events = _events(spark, tables_dir, *columns)
    views = traffic.urls.categorise(traffic.page_views(events), "url", traffic.load_rules(spark, tables_dir))
    return visitors.profiles(events, views)


def visitor_value_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers graded by how recently, how often and for how much they ordered."""
    return visitors.value_tiers(_events(spark, tables_dir))


def visitor_interest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's ten weightiest title keywords, with Chinese titles segmented by the lexicon."""
    dims = ingest.load_dimensions(spark, tables_dir, with_lexicon=True)
    events = materialize(ingest.ods_events(ingest.read_lines(spark, tables_dir), dims).select("cookieid", "eventType", "event", "dt"), "events")
    last_day = events.agg(F.max("dt")).first()[0]
    return visitors.interests(events, last_day or visitors.OPEN_END)


def visitor_return_score(spark: SparkSession, tables_dir: str, last_day: str = "2026-03-10") -> DataFrame:
    """The probability that each visitor of the week up to ``last_day`` returns within three days."""
    return visitors.return_scores(_events(spark, tables_dir), last_day)


def ad_performance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows, clicks, reach, orders and revenue of each advertisement per local day."""
    return commerce.ad_performance(_events(spark, tables_dir))


def search_word_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often searches with a word lead to an item page, and how often they find nothing."""
    stop_words, lexicon = (T.read_table(spark, tables_dir, t) for t in (T.STOP_WORDS, T.LEXICON_WORDS))
    return commerce.search_outcomes(_events(spark, tables_dir), stop_words, lexicon)


# ---------------------------------------------------------------- the stored warehouse


def loaded_warehouse(spark: SparkSession, tables_dir: str, again: str | None = None) -> daily.Warehouse:
    """A new warehouse with every folder day loaded in order, and then ``again`` once more."""
    warehouse = daily.Warehouse(spark, fresh_dir(spark, "warehouse"))
    dims, rules = ingest.load_dimensions(spark, tables_dir), traffic.load_rules(spark, tables_dir)
    days = sorted(r[0] for r in T.read_table(spark, tables_dir, T.LOG_LINES).select("log_day").distinct().collect())
    for day in [*days, *([again] if again in days else [])]:
        warehouse.load_day(day, ingest.read_lines(spark, tables_dir, [day]), dims, rules)
    return warehouse


def warehouse_daily_load(spark: SparkSession, tables_dir: str, again: str = "2026-03-05") -> DataFrame:
    """How the traffic report grew while the warehouse was loaded day by day, one day twice."""
    return loaded_warehouse(spark, tables_dir, again).history()


def person_erasure(spark: SparkSession, tables_dir: str, last_character: str = "7") -> DataFrame:
    """The stored events after people asked to be erased; accounts ending in ``last_character`` stand in for requests."""
    warehouse = daily.Warehouse(spark, fresh_dir(spark, "warehouse"))
    dims, rules = ingest.load_dimensions(spark, tables_dir), traffic.load_rules(spark, tables_dir)
    warehouse.events.replace(ingest.ods_events(ingest.read_lines(spark, tables_dir), dims))
    warehouse.set_views(list(warehouse.events.partitions()), rules)
    accounts = warehouse.events.read().select("account").where(F.col("account").endswith(last_character)).distinct()
    warehouse.erase(materialize(accounts, "requests"), rules)
    return warehouse.events.read()
