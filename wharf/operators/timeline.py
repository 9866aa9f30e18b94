"""Looking back along each key's timeline without gathering a busy key in one task.

A window over one key sorts all of its rows in one task, which a crawler's years of events
would overload.  Here rows are windowed per key and hour; what an hour hands on to later ones is
a single value, so the second window sees at most one row for each of a key's hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def latest_before(rows: DataFrame, key: str, time: str, order: list[str], value: Column, name: str, and_own: bool = False) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` among the key's earlier rows.

    Rows are in order of ``time`` (epoch milliseconds) and then ``order``, which should leave no
    ties.  With ``and_own`` a row's own value counts as well.
    """
    hour = F.expr(f"`{time}` div {HOUR_MS}")
    placed = rows.withColumns({"_hour": hour, "_value": value})
    last = 0 if and_own else -1
    within = Window.partitionBy(key, "_hour").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, last)
    near = placed.withColumn("_near", F.last("_value", ignorenulls=True).over(within))

    position = F.when(F.col("_value").isNotNull(), F.struct(time, *order))
    hours = placed.groupBy(key, "_hour").agg(F.max_by("_value", position).alias("_handed"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    handed = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_at"), F.last("_handed", ignorenulls=True).over(before).alias("_far"))
    joined = near.join(handed, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_at")), "left")
    return joined.select(*rows.columns, F.coalesce("_near", "_far").alias(name))
