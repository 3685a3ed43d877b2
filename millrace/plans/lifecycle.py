"""What later reports say about NCRs that are stored already.

Loads keep the first report of an NCR and ignore the rest. These jobs read every report
again: to show an NCR's history, to bring the stored NCR up to date, and to give it the
inspection that was not known yet when it was loaded.

A report is a landing row that the clean load accepts. Of byte copies of a file only the
first arrival counts, and a row counts from the time when its file arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import Store
from ..enums import OPEN_STATUSES
from ..functions import clean_string, normalize_datetime
from ..operators.loaders import checked_ncrs
from ..session import saved


def ncr_reports(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The accepted rows of each file's first copy, cleaned, with ``reported_at``."""
    first = files.groupBy("checksum").agg(F.min(F.struct("arrived_at", "file_path")).alias("f"))
    first = first.select("f.file_path", F.col("f.arrived_at").alias("reported_at"))
    return checked_ncrs(rows.join(first, "file_path"), keep=("reported_at", "close_out_date")).where("error IS NULL")


def ncr_history(ncrs: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """The periods in which each NCR kept its status and severity: ``ncr_id, valid_from,
    valid_to`` (NULL for the last), ``status, severity, file_path`` (of the first report,
    NULL for the stored NCR) and ``reports``.

    Reports of one moment count as one, the last of them; the stored NCR comes before
    rows, and rows by file and line.
    """
    stored = ncrs.select("ncr_id", F.col("created_at").alias("at"), F.struct(F.lit(0).alias("rank"), F.lit(None).cast("string").alias("file_path"), F.lit(0).cast("long").alias("row_num"), "status", "severity").alias("r"))
    reported = ncr_reports(rows, files).select("ncr_id", F.col("reported_at").alias("at"), F.struct(F.lit(1).alias("rank"), "file_path", "row_num", "status", "severity").alias("r"))
    kept = stored.union(reported).groupBy("ncr_id", "at").agg(F.max("r").alias("r")).select("ncr_id", "at", "r.*")

    order = Window.partitionBy("ncr_id").orderBy("at")
    same = F.lag("status").over(order).eqNullSafe(F.col("status")) & F.lag("severity").over(order).eqNullSafe(F.col("severity"))
    runs = (
        kept.withColumn("starts", ~same).withColumn("run", F.count_if("starts").over(order))
        .groupBy("ncr_id", "run").agg(
            F.min("at").alias("valid_from"), F.first("status").alias("status"), F.first("severity").alias("severity"),
            F.min_by("file_path", "at").alias("file_path"), F.count("*").alias("reports"))
    )
    return runs.select(
        "ncr_id", "valid_from", F.lead("valid_from").over(Window.partitionBy("ncr_id").orderBy("run")).alias("valid_to"),
        "status", "severity", "file_path", "reports")


UPDATED = ("status", "severity", "reviewed_at", "closed_at", "root_cause", "corrective_action", "updated_at")


def update_ncrs(store: Store, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Give stored NCRs the values of their last report, if it is newer, and return those
    changed with their new values. A second run changes nothing.

    Values that the report leaves out stay, but for a closing time: an NCR that is open
    again has none.
    """
    ncrs = store.table("ncr_facts")
    reports = ncr_reports(rows, files)
    out = normalize_datetime("close_out_date")["value"]
    new = F.struct("reported_at", "file_path", "row_num", "status", "severity", "reviewed_at", F.coalesce("closed_at", out).alias("closed_at"), "root_cause", "corrective_action")
    last = reports.select(F.col("ncr_id").alias("of"), new.alias("n")).groupBy("of").agg(F.max("n").alias("n"))
    changed = ncrs.join(last, (F.col("ncr_id") == F.col("of")) & (F.col("n.reported_at") > F.col("updated_at")))
    still_closed = F.when(~F.col("n.status").isin(*OPEN_STATUSES), F.col("closed_at"))
    changed = saved(changed.withColumns({
        "status": F.col("n.status"), "severity": F.col("n.severity"), "reviewed_at": F.coalesce("n.reviewed_at", "reviewed_at"),
        "closed_at": F.coalesce("n.closed_at", still_closed), "root_cause": F.coalesce("n.root_cause", "root_cause"),
        "corrective_action": F.coalesce("n.corrective_action", "corrective_action"), "updated_at": F.col("n.reported_at"),
    }).drop("of", "n"), "updated")
    store.revise("ncr_facts", changed)
    return changed.select("ncr_id", *UPDATED)


def relink_ncrs(store: Store, rows: DataFrame) -> DataFrame:
    """Link stored NCRs without an inspection to the one that their rows name, and return
    every such NCR with a named one: ``linked_inspection_id`` (the first, by file and line,
    that is stored; else NULL) and ``reference_count`` (how many different ones are named).

    Links that exist stay, and a second run changes nothing more.
    """
    ncrs = store.table("ncr_facts").where("linked_inspection_id IS NULL")
    ref, key = clean_string("linked_inspection_id"), clean_string("ncr_id", 100)
    # Only rows that could give a link are cleaned.
    named = rows.where(ref.isNotNull()).withColumn("_id", key).join(ncrs.select(F.col("ncr_id").alias("_id")), "_id", "left_semi").drop("_id")
    refs = (
        checked_ncrs(named).where("error IS NULL").groupBy("ncr_id", F.col("linked_inspection_id").alias("ref"))
        .agg(F.min(F.struct("file_path", "row_num")).alias("at"))
    )
    known = store.table("inspection_facts").select(F.col("inspection_id").alias("known"))
    found = saved(
        refs.join(known, F.col("ref") == F.col("known"), "left").groupBy("ncr_id")
        .agg(F.min_by("known", F.when(F.col("known").isNotNull(), F.col("at"))).alias("linked_inspection_id"), F.count("*").alias("reference_count")),
        "links")
    links = found.where("linked_inspection_id IS NOT NULL").select("ncr_id", F.col("linked_inspection_id").alias("link"))
    store.revise("ncr_facts", ncrs.join(links, "ncr_id").withColumn("linked_inspection_id", F.col("link")))
    return found
