"""Top-k per group without sending a whole group to one task.

Ranking with a window partitioned only by the group key moves every row of a
group (say, every keyword of one day) into one task.  Here rows are first
ranked inside ``(group, hash bucket)`` sub-groups, only each sub-group's best
``k`` survive, and the final ranking runs over at most ``buckets * k`` rows per
group.  The order must be total (include a tie-breaker) for exact results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_cols: list[str],
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rows of ``df`` ranked 1..k inside each group by ``order`` (ties broken by ``order`` itself).

    ``bucket_cols`` spread a group's rows over ``buckets`` sub-groups for the
    first pass (use the columns that make rows unique within a group).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    first = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order)
    pruned = df.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order)
    ranked = pruned.withColumn(rank_col, F.row_number().over(final))
    return ranked.filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition, so the ranking window only sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
