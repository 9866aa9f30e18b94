"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform)
turns every unit vector; its hash is the signed axis nearest to it.  Vectors close to each
other often share an axis.  Each table rotates anew, and a query also probes the next
nearest axes.  Within a bucket, exact inner products in double precision rank all members
in blocks, so a bucket passes on only the best few of each block.

Vectors are lifted onto spheres first: one more component makes all lengths in a narrow
band equal without changing inner products, so a band's largest product is its nearest
vector.  On one sphere for all, a single long vector would push the others together.  A
query has the same buckets in every band, so it probes all bands at once.

Every query is also compared with the longest vectors of all, whatever their buckets.  So
it gets as many answers as there are, and a few long vectors, which are answers even at
wide angles, are not missed.

The first table is searched before the others.  The last of its answers to a query bounds the
rest of the search: buckets pass on only members that are at least as near.

Null or zero vectors, those with null or non-finite components, and those of another
length than most take no part.  Equal vectors are hashed once: ties go to smaller ids, so
no more of them than a query asks for can be among its answers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.plans.workspace import materialize

TABLES = 8
PROBES = 32
#: How much longer than the shortest vector of its band the longest one can be.
BAND = 1.05
#: The longest vectors, compared with every query.
LONGEST = 1000
#: Vectors in one block of a table: no bucket has more rows than that in one task.
BLOCK_ROWS = 50_000
#: Inner products that a task holds at once.
HELD_PRODUCTS = 2_000_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation, the same for every caller; the width is a power of two."""
    width = vectors.shape[1]
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < width:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), width)
            step *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The nearest signed axes of each vector, nearest first."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def lifted(vectors: np.ndarray, longest: np.ndarray | None) -> np.ndarray:
    """Vectors padded to a power of two and, with ``longest``, each lifted to that length."""
    width = 1 << int(vectors.shape[1]).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    if longest is not None:
        out[:, -1] = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return out


def usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the vectors that take part."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    return rows.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def neighbours(table: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for each query.

    ``queries`` are rows of the same form; a query never finds its own id.
    """
    points = usable(table, key, vector)
    width = points.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    alike = F.size("v") == width["n"]
    # Of equal vectors, the k + 1 smallest ids can be answers.
    order = Window.partitionBy("v").orderBy("id")
    points = points.where(alike).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    points = materialize(points.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0]), "points")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    # Rounding keeps lengths of about 1 in one band.
    sized = points.select("point", "v", length.alias("length")).withColumn("band", F.coalesce(F.round(F.log("length") / math.log(BAND)), F.lit(0.0)))
    longest = sized.groupBy("band").agg(F.max("length").alias("longest"))
    asked = usable(queries, key, vector).where(alike)
    kinds = materialize(asked.groupBy("v").agg(F.min("id").alias("kind")), "queries")
    kind = points.schema["v"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch], numbers: range, axes: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lift = batch.column("longest").to_numpy() if "longest" in batch.schema.names else None
            vectors = lifted(matrix(batch.column("v")), lift)
            batch = batch.drop_columns(["longest"]) if lift is not None else batch
            for t in numbers:
                near = nearest_axes(vectors, t, axes)
                rows = np.repeat(np.arange(len(near)), near.shape[1])
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(t * 4 * vectors.shape[1] + near.reshape(-1))], names=[*part.schema.names, "bucket"])

    def ranked_products(left: pa.Table, right: pa.Table) -> pa.Table:
        """The k + 1 nearest members for each query, without those below the query's bound."""
        wanted, found = left.column("kind").to_numpy(), right.column("point").to_numpy()
        if not len(wanted) or not len(found):
            return pa.table({"kind": pa.array([], pa.int64()), "point": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        least = left.column("least").to_numpy() if "least" in left.column_names else np.full(len(wanted), -np.inf)
        order = np.argsort(found)
        found, members = found[order], matrix(right.column("v").combine_chunks())[order]
        asking = matrix(left.column("v").combine_chunks())
        parts = []
        step = max(1, HELD_PRODUCTS // len(found))
        for start in range(0, len(wanted), step):
            scores = asking[start : start + step] @ members.T
            top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            scores = np.take_along_axis(scores, top, axis=1)
            near = scores >= least[start : start + step, None]
            parts.append((np.repeat(wanted[start : start + step], near.sum(axis=1)), found[top][near], scores[near]))
        kind, point, score = map(np.concatenate, zip(*parts, strict=True))
        return pa.table({"kind": kind, "point": point, "score": score})

    # More than k of them, as a query can be one itself.
    always = sized.orderBy(F.desc("length"), "point").limit(max(LONGEST, k + 1)).select("point", "v").toArrow()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ranked_products(pa.Table.from_batches([batch]), always).to_batches()

    # A large bucket is ranked in blocks, each with all of the bucket's queries.
    blocks = max(1, -(-points.count() // BLOCK_ROWS))
    banded = sized.join(F.broadcast(longest), "band").select("point", "v", "longest")

    def found(asking: DataFrame, numbers: range) -> DataFrame:
        """What the buckets of some tables hold for ``asking`` (``kind, least, v``)."""
        stored = banded.mapInArrow(functools.partial(hashed, numbers=numbers, axes=1), f"point long, v {kind}, bucket long")
        stored = stored.withColumn("block", F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int"))
        probed = asking.mapInArrow(functools.partial(hashed, numbers=numbers, axes=probes), f"kind long, least double, v {kind}, bucket long")
        probed = probed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return probed.groupBy("bucket", "block").cogroup(stored.groupBy("bucket", "block")).applyInArrow(ranked_products, "kind long, point long, score double")

    def nearest(ranked: DataFrame) -> DataFrame:
        top = Window.partitionBy("kind").orderBy(F.desc("score"), "point")
        return ranked.groupBy("kind", "point").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(top)).where(F.col("n") <= k + 1)

    always_found = kinds.select("kind", "v").mapInArrow(compared, "kind long, point long, score double")
    first = materialize(nearest(found(kinds.select("kind", F.lit(float("-inf")).alias("least"), "v"), range(1)).union(always_found)), "first-answers")
    # Products of the same vectors can differ by rounding, which is far less than this.
    bound = F.when(F.max("n") > k, F.min("score") - 1e-9 * F.max(F.abs("score"))).otherwise(float("-inf"))
    bounded = kinds.join(first.groupBy("kind").agg(bound.alias("least")), "kind").select("kind", "least", "v")
    near = nearest(first.drop("n").union(found(bounded, range(1, tables))))
    answers = near.join(points.select("point", "ids"), "point").select("kind", F.explode("ids").alias("vec_id"), "score")
    few = Window.partitionBy("kind").orderBy(F.desc("score"), "vec_id")
    answers = answers.withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1)
    each = asked.join(kinds, "v").select(F.col("id").alias("query_id"), "kind").join(answers, "kind").where("query_id != vec_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
