"""Prepares a corpus for training: drops poor and toxic texts and near copies, then packs.

Each stage takes the documents that the one before it kept, and returns them with their
columns; the last returns where each piece of a document stands in a training sequence.
A null ``doc_id`` keeps its document, except where near copies of it stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import near_duplicates, packing, quality, toxicity
from wharf.llm.batches import tokenizer_file
from wharf.plans.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts that break the quality rules."""
    return quality.keep_good(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects toxic texts, as learned from the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.fit(docs, labels))


def keep_first(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_duplicates.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 4096 tokens."""
    pieces = packing.tokenize(docs, tokenizer_file("word_bpe_49k.json"))
    rows = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(rows, order=("doc_id", "piece", "ids_crc32"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_clean),
    ("n-gram Jaccard join", keep_first),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is a table of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
