"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.catalog import read_table
from millrace.llm import decontamination, embedding_dedup, exact_dedup, language_id, mixing, near_dedup, packing, repeated_spans, secrets, suffix_tree


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.copies(read_table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return near_dedup.similar_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id AS string)) % 3 = 1"))
    label = language_id.fit(docs.where("NOT coalesce(held_out, false)"))
    return docs.select("doc_id", "held_out", label(docs.text).alias("p")).select("doc_id", "held_out", "p.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.plan(read_table(spark, data_dir, "documents")).drop("mark", "runs")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 2048; the tokenizer's folder is TOKENIZER_DIR."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.93 or more."""
    return embedding_dedup.linked_vectors(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = secrets.scan(read_table(spark, data_dir, "documents"))
    count = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secrets.RULES if r.base]))
    return found.select("doc_id", *count, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat."""
    return repeated_spans.without_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id AS string)) % 7 = 2"))
    return suffix_tree.scores(docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of ten words from benchmark items."""
    found = decontamination.benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
