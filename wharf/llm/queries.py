"""Corpus queries: each applies one operator to a whole table of ``<tables>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import byte_bpe, fill_in_middle, language, licenses, line_dedup, near_duplicates, neighbours, packing, quality, sharding, spelling, token_counts, toxicity
from wharf.llm.batches import tokenizer_file


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def byte_bpe_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read(spark, tables, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and word-level BPE tokens of every document."""
    return token_counts.token_counts(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def remainder(parts: int):
    """Which part of a fixed split by document id a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; every fifth one is held out of training."""
    documents = read(spark, tables, "documents")
    model = toxicity.fit(documents, read(spark, tables, "labels").where(remainder(5) != 0))
    scored = toxicity.score(documents, model, {"doc_id": "doc_id"})
    return scored.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; every third one is held out of the profiles."""
    documents = read(spark, tables, "documents")
    profiles = language.learn_profiles(documents.where(remainder(3) != 1))
    found = language.identify(documents, profiles)
    return found.select("doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Forty shards of near equal bytes."""
    placed = sharding.shard(sharding.records(read(spark, tables, "documents")), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences of at most 4096 tokens that hold all documents."""
    pieces = packing.tokenize(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    rows = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(rows, order=("doc_id", "piece", "ids_crc32"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    judged = quality.judge(read(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that documents name, state or contain."""
    return licenses.scan_licenses(read(spark, tables, "documents"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles are at least 85 % similar."""
    return near_duplicates.classes(read(spark, tables, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = read(spark, tables, "embeddings")
    return neighbours.neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document after lines that many documents repeat are dropped."""
    left = line_dedup.drop_repeated_lines(read(spark, tables, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def fill_in_middle_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text restored from that."""
    made = fill_in_middle.fill_in_middle(read(spark, tables, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = (F.sha2(c.cast("binary"), 256).alias(n) for c, n in ((F.col("output"), "output_sha256"), (back, "restored_sha256")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words of all documents, some with planted misspellings, and the words they are variants of."""
    words = spelling.with_planted_errors(spelling.words_of(read(spark, tables, "documents")))
    return spelling.variants(spelling.vocabulary(words)).select("word", "form", "root", "n", "n_near", "form_n")
