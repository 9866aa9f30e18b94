"""Arrow batches of texts in bounded portions, and tokenizer files for tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: UTF-8 bytes of text that a task works on at once; one longer text is taken alone.
PORTION_BYTES = 1 << 19


def portions(batch: pa.RecordBatch, text: str, limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch, each with about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    portion = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(portion, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def map_texts(
    documents: DataFrame,
    kept: dict[str, str],
    text: str,
    schema: str,
    work: Callable[[list[str | None]], dict[str, pa.Array]],
) -> DataFrame:
    """Applies ``work`` to the texts of every portion.

    ``kept`` maps output names to input columns that pass through; other input columns
    are not read, so their names cannot clash.  ``schema`` declares the columns that
    ``work`` returns, one value per text.
    """
    chosen = documents.select(*(F.col(f"`{c}`").alias(n) for n, c in kept.items()), F.col(f"`{text}`").alias("__text"))
    passed = ", ".join(f"`{n}` {chosen.schema[n].dataType.simpleString()}" for n in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "__text"):
                made = work(part.column("__text").to_pylist())
                yield pa.RecordBatch.from_pydict({n: part.column(n) for n in kept} | made)

    return chosen.mapInArrow(run, f"{passed}, {schema}" if passed else schema)


def map_keyed_texts(documents: DataFrame, key: str, text: str, schema: str, work: Callable[[list, list[str | None]], dict[str, pa.Array]]) -> DataFrame:
    """Like ``map_texts`` with the key alone, which ``work`` gets beside the texts."""
    chosen = documents.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "__text"):
                made = work(part.column("__key").to_pylist(), part.column("__text").to_pylist())
                yield pa.RecordBatch.from_pydict({"__key": part.column("__key")} | made)

    kind = chosen.schema["__key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"__key {kind}, {schema}").withColumnRenamed("__key", key)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_bytes(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (a few MB), read once and sent to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of the given lengths that share one flat array of values."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
