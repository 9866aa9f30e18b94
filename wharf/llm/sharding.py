"""Division of records into shards of near equal size, by sampled splitters.

A record's order key starts with a hash of its text, so equal texts stand side by side,
and ends with a hash of its own key, so a large group of copies can still be cut.  Keys
sampled in proportion to record size give splitters; ranges that turn out overfull are
sampled again and subdivided.  Running sums inside the ranges, each in a task of its own,
then place every record on one line of bytes, which is cut into equal shards.

Records above a hundredth of a shard (at most a hundred for each shard) could not be cut
fairly at a boundary.  They are dealt out first, the largest to the emptiest shard, and
the others fill what remains.  So shard sizes differ by about one percent, unless a single
record is larger than a shard.  Null texts count as empty.  Repeated rows count each.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.plans.workspace import materialize

#: Records that one range should hold at most.
RANGE_ROWS = 1_000_000
#: Sampled keys for each range.
SAMPLES = 32
LARGE_SHARE = 0.01


def records(documents: DataFrame, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Columns: the key, ``size`` (UTF-8 bytes and ``overhead``), ``text_crc32``, ``order_key``."""
    value = F.coalesce(F.col(text), F.lit(""))
    near, own = F.xxhash64(value), F.xxhash64(F.col(key).cast("string"), value)
    return documents.select(
        F.col(key).alias(key),
        (F.octet_length(value) + overhead).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        near.bitwiseAND(~0xFFFFFF).bitwiseOR(F.shiftrightunsigned(own, 40)).alias("order_key"),
    )


def in_range(splitters: np.ndarray):
    """A column function: the number of splitters at or below an order key."""

    @F.pandas_udf("int")
    def find(keys):
        import pandas as pd

        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    return find


def find_splitters(rows: DataFrame, total: int, ranges: int) -> tuple[np.ndarray, dict[int, int]]:
    """Splitters of ranges with near equal bytes, and the bytes of each range."""
    splitters = np.zeros(0, np.int64)
    wanted = total / ranges
    chance = SAMPLES / wanted
    part, limit = rows, ranges
    for _ in range(4):
        drawn = F.pmod(F.xxhash64("order_key", "size"), F.lit(1 << 30)) < F.least(F.lit(1.0), F.col("size") * chance) * (1 << 30)
        sample = np.sort(np.array([r[0] for r in part.where(drawn).select("order_key").collect()], np.int64))
        cuts = sample[np.arange(1, limit) * len(sample) // limit] if len(sample) else sample
        splitters = np.unique(np.concatenate([splitters, cuts]))
        placed = rows.withColumn("__range", in_range(splitters)("order_key"))
        sizes = {r["__range"]: r["bytes"] for r in placed.groupBy("__range").agg(F.sum("size").alias("bytes")).collect()}
        overfull = [k for k, size in sizes.items() if size > 2 * wanted]
        if not overfull:
            break
        part = placed.where(F.col("__range").isin(overfull))
        limit = max(2, 2 * round(sum(sizes[k] for k in overfull) / wanted))
    return splitters, sizes


def shard(rows: DataFrame, shards: int = 40) -> DataFrame:
    """Adds ``shard`` and ``slot`` (from 0 without gaps) to rows of :func:`records`."""
    rows = materialize(rows, "records")
    plain = [c for c in rows.columns if c != "order_key"]
    spark = rows.sparkSession
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    least = total * LARGE_SHARE / shards
    loads = [(0, s) for s in range(shards)]
    filled, large = [0] * shards, []
    for row in sorted(rows.where(F.col("size") > least).select(plain).collect(), key=lambda r: (-r["size"], str(r))):
        load, number = heapq.heappop(loads)
        large.append((*row, number, filled[number]))
        filled[number] += 1
        heapq.heappush(loads, (load + row["size"], number))
    taken = np.zeros(shards)
    for load, number in loads:
        taken[number] = load
    room = np.maximum(total / shards - taken, 0)
    small = rows.where(F.col("size") <= least)
    rest = total - int(taken.sum())
    limits = np.cumsum(room) * (rest / max(room.sum(), 1e-9))

    splitters, sizes = find_splitters(small, max(rest, 1), max(shards, -(-count // RANGE_ROWS)))
    before = np.zeros(len(splitters) + 2, np.int64)
    for k, size in sizes.items():
        before[k + 1] = size
    before = np.cumsum(before)

    @F.pandas_udf("int")
    def by_bytes(place, size, until):
        import pandas as pd

        middle = before[place.to_numpy()] + until.to_numpy() - size.to_numpy() / 2
        return pd.Series(np.minimum(np.searchsorted(limits, middle, "right"), shards - 1).astype(np.int32))

    line = Window.partitionBy("__range").orderBy("order_key", *plain).rowsBetween(Window.unboundedPreceding, 0)
    placed = small.withColumn("__range", in_range(splitters)("order_key"))
    placed = placed.withColumns({"__until": F.sum("size").over(line), "__row": F.row_number().over(line)})
    placed = materialize(placed.withColumn("shard", by_bytes("__range", "size", "__until")), "placed")
    # A range meets few shards, so these rows number less than ranges and shards together.
    slots, free = [], list(filled)
    for r in placed.groupBy("__range", "shard").agg(F.min("__row").alias("first"), F.count("*").alias("n")).orderBy("__range", "shard").collect():
        slots.append((r["__range"], r["shard"], free[r["shard"]] - r["first"]))
        free[r["shard"]] += r["n"]
    shifts = spark.createDataFrame(slots, "__range int, shard int, __shift long")
    placed = placed.join(F.broadcast(shifts), ["__range", "shard"]).select(*plain, "shard", (F.col("__row") + F.col("__shift")).alias("slot"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in plain)
    return placed.union(spark.createDataFrame(large, f"{schema}, shard int, slot long"))
