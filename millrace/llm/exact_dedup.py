"""Exact duplicates, with very frequent texts settled apart from the shuffle.

A text copied into a third of all rows would send a third of all rows to one
task. A Misra-Gries summary finds the digests that frequent, whichever they are;
their winners are computed with map-side aggregation and broadcast, and only the
other digests, whose groups are then small, are grouped by a shuffle.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.llm.work import keep_rows, saved

#: Digests that the summary tracks. One held by more than about 1 row in 1000 is
#: found for certain, so no group left to the shuffle is larger than that.
TRACKED = 4096
FREQUENT = 1024


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""
    low = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in low], pa.string())


def copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``keep_id`` (the largest key among the
    rows of equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of a group is kept, also where its largest key repeats; a null
    key loses to any other. Null texts equal empty ones. Other columns are ignored.
    """
    digests = saved(
        docs.select(F.col(key).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    frequent = (
        digests.withColumn("part", F.col("row") % 64).groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {TRACKED})").alias("s"))
        .groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(s, {TRACKED})").alias("s"))  # no row if empty
        .select(F.explode(F.expr(f"approx_top_k_estimate(s, {FREQUENT})")).alias("x"))
        .select("x.item").distinct()
    )
    best = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row")
    winners = (
        digests.join(F.broadcast(frequent), F.col("text_sha256") == F.col("item"))
        .groupBy("item").agg(F.max(best).alias("best"), F.count("*").alias("group_size"))
    )
    tagged = digests.join(F.broadcast(winners), F.col("text_sha256") == F.col("item"), "left")
    group = Window.partitionBy("text_sha256")
    rest = (
        tagged.where("item IS NULL").drop("best", "group_size")
        .withColumns({"best": F.max(best).over(group), "group_size": F.count("*").over(group)})
    )
    return tagged.where("item IS NOT NULL").unionByName(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each text, the one that ``copies`` keeps; all columns stay."""
    found = copies(docs, text, key).withColumnRenamed("text_sha256", "mark")
    return keep_rows(docs, key, text_digest(F.col(text)), found)
