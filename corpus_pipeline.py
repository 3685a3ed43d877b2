"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before kept, and the data
folder. What it returns is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.catalog import read_table
from millrace.llm import exact_dedup, language_id, mixing, near_dedup, packing
from millrace.llm.work import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: texts without a letter go. The language found
    takes the place of a missing label; without any label to learn from it stays null."""
    label = language_id.fit(docs)
    found = F.nullif(label(docs.text)["lang_pred"], F.lit("und"))
    return docs.where(docs.text.rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", found))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return near_dedup.drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the words that a mix by source weights takes of them."""
    return mixing.mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
