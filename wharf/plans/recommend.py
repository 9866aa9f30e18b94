"""Recommends items by what visitors with shared items touched.

Visitors and items form a sparse 0/1 matrix.  The similarity of two items is the number of
visitors who have both, divided by those who have at least one.  Most items have one visitor only:
the most similar to them are that visitor's rarest items, without counting.  Of the others, busy visitors
have so many pairs that the pairs cannot be stored.  So the matrix is dealt out in blocks: a task gets some
items and, for every visitor who has one of them, that visitor's share of the items to compare
with.  It counts one item's pairs at a time and keeps the most similar ones only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.strings import is_usable
from wharf.operators.bounded import broadcast_if_small
from wharf.operators.topk import top_k, top_k_per_group
from wharf.plans.commerce import field, viewed_item
from wharf.plans.traffic import PAGE_VIEW
from wharf.plans.workspace import materialize

TOUCHES = ("add_cart", "collect", "share", "thumb_up")
SIMILAR_ITEMS = 20
RECOMMENDED = 10
#: Items that one task compares its own items with, counted once for each visitor who has them.
PART_ITEMS = 5_000_000


def visitor_items(ods: DataFrame) -> DataFrame:
    """Distinct ``cookieid, item`` of items that visitors kept, shared, liked or looked at."""
    touched = F.when(F.col("eventType").isin(*TOUCHES), field("itemId"))
    viewed = F.when(F.col("eventType") == PAGE_VIEW, viewed_item())
    return ods.where(is_usable("cookieid")).select("cookieid", F.coalesce(touched, viewed).alias("item")).where("item IS NOT NULL").distinct()


def similar_items(has: DataFrame, k: int = SIMILAR_ITEMS, part_items: int = PART_ITEMS) -> DataFrame:
    """``item, other, similarity``: the ``k`` most similar items of each, ties in order of ``other``."""
    # Ids in the order of the items, so that tasks break ties without their texts.
    ordered = has.groupBy("item").agg(F.count("*").alias("n")).repartitionByRange("item").sortWithinPartitions("item")
    items = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), "items")
    entries = materialize(has.join(broadcast_if_small(items), "item").select("cookieid", "item", "id", "n"), "item-entries")
    # Of items that share one visitor only, those with fewest visitors are the most similar.
    rarest = materialize(top_k_per_group(entries, ["cookieid"], [F.col("n").asc(), F.col("id").asc()], k + 1, ["id"]), "rarest-items")
    lone = _similar_to_lone(entries.where("n = 1"), rarest, k)

    shared = entries.where("n > 1").select("cookieid", "id", "n")
    near = _similar_to_shared(shared, rarest.where("n = 1").select("cookieid", "id", "n"), k, part_items)
    names = broadcast_if_small(items.select("item", "id"))
    named = near.join(names.withColumnRenamed("id", "a"), "a").join(names.toDF("other", "b"), "b")
    return lone.unionByName(named.select("item", "other", "similarity"))


def _similar_to_lone(lone: DataFrame, rarest: DataFrame, k: int) -> DataFrame:
    """``similar_items`` of items with one visitor: the ``rarest`` others of that visitor."""
    lists = rarest.groupBy("cookieid").agg(F.sort_array(F.collect_list(F.struct("n", "id", "item"))).alias("rarest"))
    others = F.slice(F.filter("rarest", lambda e: e["id"] != F.col("id")), 1, k)
    found = lone.join(lists, "cookieid").select("item", F.explode(others).alias("e"))
    return found.select("item", F.col("e.item").alias("other"), (F.lit(1.0) / F.col("e.n")).alias("similarity"))


def _similar_to_shared(shared: DataFrame, lone: DataFrame, k: int, part_items: int) -> DataFrame:
    """``a, b, similarity``: the ``k`` items of ``shared`` and ``lone`` most similar to each in ``shared``."""
    compared = shared.unionByName(lone)
    parts = max(1, -(-compared.count() // part_items))
    blocks = max(1, -(-4 * shared.sparkSession.sparkContext.defaultParallelism // parts))
    entry, h = F.struct("id", "n"), F.xxhash64("id")
    own = shared.groupBy("cookieid", F.pmod(h, F.lit(blocks)).alias("block")).agg(F.collect_list(entry).alias("own"))
    held = compared.groupBy("cookieid", F.pmod(F.shiftright(h, 32), F.lit(parts)).alias("part")).agg(F.collect_list(entry).alias("held"))
    near = own.join(held, "cookieid").select("block", "part", "own", "held").groupBy("block", "part").applyInArrow(_most_similar(k), "a long, b long, similarity double")
    if parts == 1:
        return near
    best = Window.partitionBy("a").orderBy(F.col("similarity").desc(), "b")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")


def _most_similar(k: int) -> Callable[[pa.Table], pa.Table]:
    """For rows of visitors with entries ``own`` and ``held``, the ``k`` of all held items most similar to each own one."""

    def compare(visitors: pa.Table) -> pa.Table:
        own, held = (visitors.column(c).combine_chunks() for c in ("own", "held"))
        visitor = np.repeat(np.arange(len(own)), own.value_lengths())
        mine, mine_n = (own.flatten().field(c).to_numpy() for c in ("id", "n"))
        lengths = held.value_lengths().to_numpy()
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        theirs, theirs_n = (held.flatten().field(c).to_numpy() for c in ("id", "n"))
        ids, first, place = np.unique(theirs, return_index=True, return_inverse=True)
        n, place = theirs_n[first], place.astype(np.int32)

        order = np.argsort(mine, kind="stable")
        found = []
        for item, begin, size in zip(*np.unique(mine[order], return_index=True, return_counts=True), strict=True):
            rows = order[begin : begin + size]
            met = np.concatenate([place[starts[v] : ends[v]] for v in visitor[rows]])
            if 8 * len(met) < len(ids):
                others, both = np.unique(met, return_counts=True)
            else:
                both = np.bincount(met, minlength=len(ids))
                others = np.flatnonzero(both)
                both = both[others]
            similarity = both / (mine_n[rows[0]] + n[others] - both)
            similarity[ids[others] == item] = 0
            least = np.partition(similarity, -k)[-k] if len(others) > k else 0
            best = np.flatnonzero(similarity > least)
            if least > 0:  # ties: the first items in order
                best = np.concatenate([best, np.flatnonzero(similarity == least)[: k - len(best)]])
            found.append((np.full(len(best), item), ids[others[best]], similarity[best]))
        a, b, similarity = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"a": a, "b": b, "similarity": similarity})

    return compare


def recommend(has: DataFrame, similar: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``cookieid, rank, item, score``: the best items that a visitor lacks, by summed similarity."""
    offered = has.join(broadcast_if_small(similar), "item").groupBy("cookieid", F.col("other").alias("item")).agg(F.sum("similarity").alias("score"))
    new = offered.join(has, ["cookieid", "item"], "left_anti")
    best = top_k_per_group(new, ["cookieid"], [F.round("score", 9).desc(), F.col("item").asc()], k, ["item"])
    return best.select("cookieid", F.col("rank").cast("int"), "item", "score")


def recommendations(ods: DataFrame, similar_path: str) -> DataFrame:
    """Recommendations for every visitor; the table of similar items is written to ``similar_path``."""
    has = materialize(visitor_items(ods), "visitor-items")
    similar_items(has).write.parquet(similar_path)
    return recommend(has, ods.sparkSession.read.parquet(similar_path))


def backtest(past: DataFrame, future: DataFrame, similar_path: str, k: int = RECOMMENDED) -> DataFrame:
    """How many later items the recommendations foresee, beside those of the most popular items.

    ``past`` and ``future`` are ODS rows.  One row for each method and number of recommendations up
    to ``k``, over visitors with items in the past and new ones later.
    """
    had = materialize(visitor_items(past), "past-items")
    new = visitor_items(future).join(had, ["cookieid", "item"], "left_anti").join(had.select("cookieid").distinct(), "cookieid", "left_semi")
    new = materialize(new, "new-items")
    judged = materialize(new.groupBy("cookieid").agg(F.count("*").alias("n")), "judged")
    visitors, wanted = judged.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    similar_items(had).write.parquet(similar_path)
    theirs = had.join(judged.select("cookieid"), "cookieid", "left_semi")
    similar = recommend(theirs, past.sparkSession.read.parquet(similar_path), k).select(F.lit("similar").alias("method"), "cookieid", "rank", "item")
    popular = most_popular(had, theirs, k).select(F.lit("popular").alias("method"), "cookieid", "rank", "item")
    given = similar.unionByName(popular).join(new.withColumn("hit", F.lit(1)), ["cookieid", "item"], "left")
    ranks = given.groupBy("method", "rank").agg(F.count("*").alias("given"), F.count("hit").alias("hits"))
    grid = past.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("k"), F.explode(F.array(F.lit("similar"), F.lit("popular"))).alias("method"))
    upto = grid.join(F.broadcast(ranks.withColumnRenamed("method", "m")), (F.col("m") == F.col("method")) & (F.col("rank") <= F.col("k")), "left")
    summed = upto.groupBy("method", "k").agg(F.coalesce(F.sum("given"), F.lit(0)).alias("recommended"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
    return summed.select(
        "method", "k", F.lit(visitors).cast("long").alias("visitors"), "recommended", "hits",
        F.try_divide("hits", "recommended").alias("precision"), F.try_divide(F.col("hits"), F.lit(wanted)).alias("recall"),
    )


def most_popular(had: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """For each visitor the ``k`` items with most holders that they lack.

    A visitor who has m of the best items needs the first m + k of them, so each one gets the list
    up to the first ``k`` gaps: whoever lacks an item among the best ``k`` closes early.
    """
    ranked = had.groupBy("item").agg(F.count("*").alias("n"))
    most = visitors.groupBy("cookieid").agg(F.count("*").alias("m"))
    deepest = most.agg(F.max("m")).first()[0] or 0
    best = ranked.orderBy(F.col("n").desc(), "item").limit(deepest + k)
    listed = materialize(top_k(best, [F.col("n").desc(), F.col("item").asc()], deepest + k, "place").select("item", "place"), "popular")
    # The items someone has, by place: the i-th item they lack lies i + (how many they have before it) down.
    held = visitors.join(broadcast_if_small(listed), "item").groupBy("cookieid").agg(F.sort_array(F.collect_list("place")).alias("held"))
    people = most.join(held, "cookieid", "left").withColumn("held", F.coalesce("held", F.array().cast("array<int>")))
    gaps = F.slice(F.array_except(F.sequence(F.lit(1), F.size("held") + k), F.col("held")), 1, k)
    places = people.select("cookieid", F.posexplode(gaps).alias("rank", "place"))
    return places.join(broadcast_if_small(listed), "place").select("cookieid", (F.col("rank") + 1).alias("rank"), "item")
