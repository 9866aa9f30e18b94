"""User profiles: who a visitor is, when they are active, what interests them and whether they return.

A visitor is a ``cookieid`` that is not NULL, blank or the text ``null``.  Inputs are ODS rows.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.dates import local_date
from wharf.functions.strings import has_visible_char, is_usable
from wharf.operators.keywords import split_keywords
from wharf.operators.topk import top_k_per_group
from wharf.plans.commerce import order_rows
from wharf.plans.reports import SHANGHAI
from wharf.plans.traffic import PAGE_VIEW
from wharf.plans.workspace import fresh_dir, materialize

OPEN_END = "9999-12-31"
HALF_LIFE_DAYS = 7

# ---------------------------------------------------------------- runs of active days


def _day_before(day: str) -> str:
    return (datetime.date.fromisoformat(day) - datetime.timedelta(days=1)).isoformat()


class ActiveDays:
    """The history of visitors' unbroken runs of active days, kept in folder ``path`` day by day.

    ``day=<D>/kind=latest`` holds one row per visitor seen until D with their latest run, and
    ``kind=ended`` the runs that turned out to be over when their visitor came back on D.  A day is
    made from the day before and its own events only; making it again gives the same folder.
    """

    schema = "cookieid string, first_day string, range_start string, range_end string, kind string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, days: list[str], kind: str) -> DataFrame:
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*(f"{self.path}/day={d}" for d in days))
        return rows.where(F.col("kind") == kind).select("cookieid", "first_day", "range_start", "range_end")

    def add_day(self, day: str, active: DataFrame, previous: str | None) -> None:
        """Adds ``day`` with its events' ``cookieid``; ``previous`` is the day added before it."""
        if previous is None:
            known = self.spark.createDataFrame([], self.schema).drop("kind")
        else:
            known = self._read([previous], "latest")
        today = active.where(is_usable("cookieid")).select("cookieid").distinct().withColumn("today", F.lit(day))
        both = known.join(today, "cookieid", "full")
        goes_on = F.col("today").isNull() | (F.col("range_end") == _day_before(day))
        begins = F.when(goes_on & F.col("range_start").isNotNull(), F.col("range_start")).otherwise(F.col("today"))
        latest = F.struct(F.coalesce("first_day", "today").alias("first_day"), begins.alias("range_start"), F.coalesce("today", "range_end").alias("range_end"), F.lit("latest").alias("kind"))
        ended = F.struct("first_day", "range_start", "range_end", F.lit("ended").alias("kind"))
        returned = F.col("range_start").isNotNull() & ~goes_on
        rows = both.select("cookieid", F.inline(F.when(returned, F.array(latest, ended)).otherwise(F.array(latest))))
        rows.write.mode("overwrite").partitionBy("kind").parquet(f"{self.path}/day={day}")

    def ranges(self, days: list[str]) -> DataFrame:
        """All runs after the last of ``days``; those that reach it have an open end."""
        last = max(days)
        latest = self._read([last], "latest").withColumn("range_end", F.when(F.col("range_end") == last, F.lit(OPEN_END)).otherwise(F.col("range_end")))
        return latest.unionByName(self._read(days, "ended"))


# ---------------------------------------------------------------- profile


def _latest(name: str) -> Column:
    """The usable value with the greatest time, ties to the greatest value."""
    return F.max(F.when(is_usable(name), F.struct("commit_time", name)))[name].alias(name)


def _most_frequent(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per visitor the values that most rows hold, ties to the least."""
    counts = rows.groupBy("cookieid", *values).agg((-F.count("*")).alias("less"))
    best = counts.groupBy("cookieid").agg(F.min(F.struct("less", *values)).alias("best"))
    return best.select("cookieid", *(F.col("best")[v].alias(v) for v in values))


def spending(ods: DataFrame) -> DataFrame:
    """Per visitor the distinct orders and what they cost: each order counts with its greatest amount."""
    each = order_rows(ods).where(is_usable("cookieid")).groupBy("cookieid", "order_id").agg(F.max("amount").alias("amount"), F.max("commit_time").alias("last"))
    return each.groupBy("cookieid").agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"), F.max("last").alias("last_order"))


def profiles(ods: DataFrame, traffic_detail: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """One row per visitor: account, device, home place, activity, favourite category and spending.

    ``traffic_detail`` gives ``cookieid`` and ``urlct`` of page views.
    """
    known = ods.where(is_usable("cookieid")).withColumn("day", local_date(F.col("commit_time"), tz))
    latest = ["account", "osName", "manufacture", "appVer", "release_ch"]
    # Days are few, so their set stays small for the busiest visitor.
    visitors = known.groupBy("cookieid").agg(
        *map(_latest, latest), F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.size(F.collect_set("day")).cast("long").alias("active_days"), F.count("*").alias("events")
    )
    homes = _most_frequent(known.where(has_visible_char(F.col("province"))), ["province", "city"])
    per_category = traffic_detail.where(is_usable("cookieid")).groupBy("cookieid", "urlct").agg(F.count("*").alias("views"))
    favourite = F.min(F.struct((-F.col("views")).alias("less"), "urlct"))["urlct"].alias("urlct")
    views = per_category.groupBy("cookieid").agg(F.sum("views").alias("page_views"), favourite)
    joined = visitors.join(homes, "cookieid", "left").join(views, "cookieid", "left").join(spending(ods), "cookieid", "left")
    return joined.select(
        "cookieid", *latest, "province", "city", "first_day", "last_day", "active_days", "events", F.coalesce("page_views", F.lit(0)).cast("long").alias("page_views"),
        "urlct", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def value_tiers(ods: DataFrame) -> DataFrame:
    """Each buyer's last order, orders and spending, graded from 1 to 5 by the share of buyers below."""
    buyers = materialize(spending(ods), "buyers")
    total = buyers.count()
    graded = buyers.withColumn("rounded", F.round("spend", 6))
    for value, grade in (("last_order", "recency"), ("orders", "frequency"), ("rounded", "monetary")):
        graded = graded.join(_grades(buyers.withColumn("rounded", F.round("spend", 6)), value, grade, total), value)
    return graded.select("cookieid", "last_order", "orders", "spend", "recency", "frequency", "monetary")


def _grades(buyers: DataFrame, value: str, grade: str, total: int) -> DataFrame:
    """The grade of each distinct value.  Counts below it are summed in ranges, then inside each."""
    counts = materialize(buyers.groupBy(value).agg(F.count("*").alias("n")).repartitionByRange(value).withColumn("part", F.spark_partition_id()), "counts")
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    below = counts.withColumn("inside", inside).join(F.broadcast(before), "part")  # a row for each range
    return below.select(value, (F.expr(f"(5 * (inside + before)) div {max(total, 1)}") + 1).cast("int").alias(grade))


# ---------------------------------------------------------------- interests


def interests(ods: DataFrame, last_day: str, k: int = 10, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """The ``k`` title keywords of each visitor's page views that weigh most; a view's weight halves
    every ``half_life`` days before ``last_day``.

    Rows need ``title_kwds`` in their event.  Occurrences of a day are counted before they are weighed.
    """
    words = F.col("event").getItem("title_kwds")
    views = ods.where((F.col("eventType") == PAGE_VIEW) & F.col("event").getItem("title").isNotNull() & is_usable("cookieid") & (words != ""))
    daily = views.select("cookieid", "dt", F.explode(split_keywords(words)).alias("keyword")).groupBy("cookieid", "keyword", "dt").agg(F.count("*").alias("n"))
    weight = F.col("n") * F.pow(F.lit(0.5), F.datediff(F.lit(last_day).cast("date"), F.col("dt").cast("date")) / half_life)
    summed = daily.groupBy("cookieid", "keyword").agg(F.sum(weight).alias("weight"))
    best = top_k_per_group(summed, ["cookieid"], [F.round("weight", 9).desc(), F.col("keyword").asc()], k, ["keyword"])
    return best.select("cookieid", F.col("rank").cast("int"), "keyword", "weight")


def active_day_history(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Builds the history from stored events (``cookieid``, partitioned by ``dt``), one day after the other."""
    history = ActiveDays(spark, fresh_dir(spark, "active-days"))
    days = sorted(r[0] for r in events.select("dt").distinct().collect())
    for previous, day in zip([None, *days], days):
        history.add_day(day, events.where(F.col("dt") == day), previous)
    return history.ranges(days) if days else spark.createDataFrame([], history.schema).drop("kind")


# ---------------------------------------------------------------- return


def activity(ods: DataFrame, last_day: str, days: int) -> DataFrame:
    """What each visitor did in the ``days`` folder days up to ``last_day``, as numbers to learn from."""
    first = (datetime.date.fromisoformat(last_day) - datetime.timedelta(days=days - 1)).isoformat()
    rows = ods.where(is_usable("cookieid") & F.col("dt").between(first, last_day))
    daily = rows.groupBy("cookieid", "dt").agg(F.count("*").alias("n")).withColumn("age", F.datediff(F.lit(last_day).cast("date"), F.col("dt").cast("date")))
    return daily.groupBy("cookieid").agg(
        F.log1p(F.sum("n")).alias("rows"),
        F.log1p(F.sum(F.when(F.col("age") < days / 2, F.col("n")).otherwise(0))).alias("recent_rows"),
        F.count("*").cast("double").alias("active_days"),
        F.min("age").cast("double").alias("days_away"),
    )


def return_scores(ods: DataFrame, last_day: str, within: int = 3, days: int = 7) -> DataFrame:
    """The probability that each recent visitor comes back in the ``within`` days after ``last_day``.

    A logistic regression learns from all visitors how activity up to ``within`` days earlier went
    together with coming back until ``last_day``.  Later rows are never read.
    """
    known = materialize(ods.where(F.col("dt") <= last_day).select("cookieid", "dt"), "activity")
    then = (datetime.date.fromisoformat(last_day) - datetime.timedelta(days=within)).isoformat()
    back = known.where((F.col("dt") > then) & is_usable("cookieid")).select("cookieid").distinct().withColumn("label", F.lit(1.0))
    names = ["rows", "recent_rows", "active_days", "days_away"]
    seen = materialize(activity(known, then, days).join(back, "cookieid", "left").fillna(0.0, ["label"]), "examples")
    now = activity(known, last_day, days)
    if seen.isEmpty():
        return now.select("cookieid", F.lit(0.5).alias("score"))
    gather = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(gather.transform(seen))
    # The model's own transform sends its training summary to the tasks, and with it the session,
    # which cannot be sent once it has observed a query.  The weights are all that a score needs.
    margin = sum((F.col(n) * float(w) for n, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("cookieid", (1 / (1 + F.exp(-margin))).alias("score"))
