"""Document registry and audit runs.

A document is one file content: its id is its SHA-256 checksum, so byte
copies under other names share one document. Registration walks the files in
a given order: a checksum already registered (or registered by an earlier
file of the batch) reuses that document; otherwise a file whose name and size
match a registered document with other bytes is refused; otherwise it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..enums import FINAL_RUN_STATUSES

NEW, EXISTING, REFUSED = "new", "existing", "refused"


def register_documents(files: DataFrame, registry: DataFrame, order: Column | None = None,
                       refuse_clashes: bool = True) -> DataFrame:
    """Decide ``outcome`` (new, existing, refused) and ``document_id`` for each file.

    ``files`` has file_path, filename, file_size_bytes and checksum; ``order``
    ranks them (default: by path). Only the first file of each checksum, name and
    size can register a document, so the files shrink to those first, and copies
    cost nothing however many there are. Rounds of aggregates and equi-joins then
    find the files that register: those with no earlier candidate of the same
    checksum, nor of the same name and size. What they rule out drops with them,
    so a round is needed only where one decision waits for another. With the
    registering files known, every file's outcome follows from its place.
    """
    base = files.select(
        "file_path", "checksum", (order if order is not None else F.struct("file_path")).alias("_ord"),
        F.struct("filename", F.coalesce(F.col("file_size_bytes"), F.lit(-1)).alias("size")).alias("_ns"),
    )
    known = registry.groupBy("checksum").agg(F.min("id").alias("_known"))
    open_ = base.groupBy("checksum", "_ns").agg(F.min("_ord").alias("_ord")).join(known, "checksum", "left_anti")
    if refuse_clashes:
        taken = registry.select(F.struct("filename", F.coalesce(F.col("file_size_bytes"), F.lit(-1)).alias("size")).alias("_ns"))
        open_ = open_.join(taken, "_ns", "left_anti").checkpoint()
        registered = open_.where(F.lit(False)).select("checksum", "_ord")
        while not open_.isEmpty():
            of_checksum = open_.groupBy("checksum").agg(F.min("_ord").alias("_c"))
            of_name = open_.groupBy("_ns").agg(F.min("_ord").alias("_n"))
            new = (
                open_.join(of_checksum, "checksum").join(of_name, "_ns")
                .where(F.col("_ord").eqNullSafe(F.col("_c")) & F.col("_ord").eqNullSafe(F.col("_n")))
                .select("checksum", "_ns", "_ord").checkpoint()
            )
            registered = registered.union(new.select("checksum", "_ord"))
            open_ = open_.join(new.select("checksum"), "checksum", "left_anti").join(new.select("_ns"), "_ns", "left_anti").checkpoint()
    else:
        registered = open_.groupBy("checksum").agg(F.min("_ord").alias("_ord"))
    first = registered.withColumnRenamed("_ord", "_first")
    outcome = (
        F.when(F.col("_known").isNotNull() | (F.col("_first") < F.col("_ord")), EXISTING)
        .when(F.col("_first").eqNullSafe(F.col("_ord")), NEW).otherwise(REFUSED)
    )
    return (
        base.join(known, "checksum", "left").join(first, "checksum", "left").withColumn("outcome", outcome)
        .select("file_path", "outcome", F.when(F.col("outcome") != REFUSED, F.coalesce("_known", "checksum")).alias("document_id"))
    )


def registry_rows(files: DataFrame, outcomes: DataFrame, source: str) -> DataFrame:
    """Registry rows for the files registered as new: id and checksum, source, name,
    path, size and received time (the file's arrival)."""
    new = outcomes.where(F.col("outcome") == NEW).select(F.col("file_path").alias("_p"))
    f = files.join(new, files["file_path"] == new["_p"], "left_semi")
    return f.select(
        F.col("checksum").alias("id"), F.lit(source).alias("source"), "filename", "file_path",
        "checksum", "file_size_bytes", F.col("arrived_at").alias("received_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def run_id(batch_id: str, file_path: Column, stage: str) -> Column:
    """Deterministic run id from batch, path and stage, so replaying a batch is harmless."""
    return F.abs(F.xxhash64(F.lit(batch_id), file_path, F.lit(stage)))


def record_runs(outcomes: DataFrame, batch_id: str, stage: str, started_at: Column,
                finished_at: Column | None = None) -> DataFrame:
    """Audit rows for stage attempts.

    ``outcomes`` has file_path, document_id, status and optionally
    error_message and the three row counts (default 0). ``finished_at`` is set
    only for SUCCESS, FAILED and PARTIAL.
    """
    cols = set(outcomes.columns)

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long") if c in cols else F.lit(0).cast("long")

    finish = finished_at if finished_at is not None else started_at
    return outcomes.select(
        run_id(batch_id, F.col("file_path"), stage).alias("run_id"),
        F.col("document_id"), F.lit(stage).alias("stage"), F.col("status"),
        (F.col("error_message") if "error_message" in cols else F.lit(None).cast("string")).alias("error_message"),
        count("rows_attempted").alias("rows_attempted"), count("rows_succeeded").alias("rows_succeeded"),
        count("rows_failed").alias("rows_failed"),
        started_at.alias("started_at"),
        F.when(F.col("status").isin(*FINAL_RUN_STATUSES), finish).alias("finished_at"),
        F.to_json(F.struct(F.lit(batch_id).alias("batch_id"), F.col("file_path"))).alias("metadata"),
    )
