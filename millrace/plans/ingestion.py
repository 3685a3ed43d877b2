"""Whole ingestion jobs: CSV drops, extracted documents and mixed path lists.

Each job is one Spark plan per record kind over all files of the batch, not a
loop over files. The order of effects makes a rerun and a replay harmless:

1. decide what becomes of each file, log it, then register new documents; a file that
   comes again is not decided anew, even if the registry has changed since,
2. classify the rows of the batch's files, write them once, then append only new facts
   (inspections first, so NCR links see them),
3. append rejects and audit runs to the batch's own folders,
4. write the receipts and return a DataFrame over what was written.

Intermediate results are written as Parquet to the session's shared folder; later
steps read the columns they need, and a lost executor recomputes from there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import FACT_TABLE, Store
from ..functions import iso_date, ts_lit
from ..operators import documents as D
from ..operators import loaders as L
from ..session import saved
from ..sources.csv_files import read_csv_records, widest
from ..sources.listing import csv_document_type, file_kind, list_files, route_csv
from ..sources.registry import REFUSED, record_runs, register_documents, registry_rows

KINDS = ("inspection", "ncr", "maintenance")
REFUSED_ERROR = "Document refused: another file with the same name and size is registered"
UNROUTED_ERROR = "Could not determine file type"
GATE_ERROR = "Insufficient text extracted from PDF"
UNTYPED_ERROR = "Could not determine PDF document type"


@dataclass
class Batch:
    """Identity and clock of one ingestion run."""

    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    loaded_at: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))

    @property
    def at(self) -> Column:
        return ts_lit(self.loaded_at)


def _facts(new: DataFrame, kind: str, batch: Batch) -> DataFrame:
    return new.select(
        *L.FACT_COLUMNS[kind], "document_id", batch.at.alias("created_at"), batch.at.alias("updated_at")
    )


def _append_runs(store: Store, runs: DataFrame, batch: Batch) -> None:
    """Append audit rows; a replayed batch adds none. ``metadata`` names batch and path."""
    store.append_batch("run_log", runs, batch.batch_id, ("run_id", "stage", "metadata"))


def _write_receipts(store: Store, receipts: DataFrame, batch: Batch) -> DataFrame:
    store.append_batch("receipts", receipts, batch.batch_id, ("file_path",))
    return store.batch("receipts", batch.batch_id).drop("batch_id")


def _write_rejects(store: Store, records: DataFrame, batch: Batch) -> None:
    store.append_batch("rejects", L.rejects(records), batch.batch_id, ("file_path", "kind", "row_num"))


def _register(store: Store, files: DataFrame, outcomes: DataFrame, source: str) -> None:
    """Append the documents of the files that ``outcomes`` calls new, unless they are there."""
    rows = registry_rows(files, outcomes, source)
    known = store.table("doc_registry").select(F.col("id").alias("_known"))
    store.append("doc_registry", rows.join(known, rows["id"] == known["_known"], "left_anti"))


def decide_files(store: Store, files: DataFrame, order: Column, batch: Batch) -> DataFrame:
    """``file_path, outcome, document_id`` of every file, and the new documents registered.

    A file seen before under the same path with the same bytes keeps its outcome. Others
    are decided by :func:`register_documents` and logged before the registry changes, so a
    run that stops in between is finished by the next one with the same outcomes.
    """
    known = store.table("file_decisions").select("file_path", "checksum", "outcome", "document_id")
    logged = saved(known.join(files.select("file_path", "checksum"), ["file_path", "checksum"], "left_semi"), "logged")
    fresh = files
    if not logged.isEmpty():
        _register(store, files, logged, "CSV")
        fresh = files.join(logged.select("file_path"), "file_path", "left_anti")
    decided = register_documents(fresh, store.table("doc_registry"), order).join(files.select("file_path", "checksum"), "file_path")
    decided = saved(decided, "decided")
    store.append_batch("file_decisions", decided, batch.batch_id, ("file_path",))
    _register(store, files, decided, "CSV")
    return logged.drop("checksum").unionByName(decided.drop("checksum"))


# ---------------------------------------------------------------- CSV

def ingest_csv(store: Store, files: DataFrame, rows: dict[str, DataFrame], mode: str = "clean",
               order: Column | None = None, batch: Batch | None = None) -> DataFrame:
    """Register, route, clean, validate and load the rows of a batch of CSV files.

    ``files``: listing (file_path, filename, file_size_bytes, checksum,
    arrived_at, and ``header`` for raw mode). ``rows``: per record kind, the
    landing rows of those files (file_path, row_num, string columns).
    ``order`` ranks files for first-wins decisions (default: by path).

    Returns one receipt per file: file_path, document_id, document_type,
    status, rows_attempted, rows_succeeded, rows_failed, error.
    """
    if mode not in ("clean", "raw"):
        raise ValueError(f"mode must be clean or raw, got {mode!r}")
    batch = batch or Batch()
    ord_col = order if order is not None else F.struct(F.col("file_path"))
    max_errors = 10 if mode == "clean" else 5

    outcomes = decide_files(store, files, ord_col, batch)
    listed = files.select(
        "file_path", "filename", ord_col.alias("_ord"), route_csv("filename").alias("kind"),
        *(["header"] if "header" in files.columns else []),
    )
    f = saved(listed.join(outcomes, "file_path", "left"), "files")
    loadable = f.where(F.col("kind").isNotNull() & (F.col("outcome") != REFUSED))
    layout = f.select("file_path", "header") if "header" in f.columns else None

    summaries = []
    for kind in KINDS:
        targets = loadable.where(F.col("kind") == kind).select("file_path", "document_id", F.col("_ord").alias("_order"))
        # Rows of other files go before any cleaning. The list of files is small and was
        # just written, so Spark knows its size and can broadcast it: the rows then stay
        # where they were read, and the cleaning keeps the scan's parallelism.
        records, new = L.load(kind, mode, rows[kind].join(targets, "file_path"), store.table(FACT_TABLE[kind]),
                              store.table("inspection_facts"), layout)
        store.append(FACT_TABLE[kind], _facts(new, kind, batch))
        _write_rejects(store, records, batch)
        summaries.append(L.load_summary(records, max_errors))

    summary = summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
    s = summary.select(
        F.col("file_path").alias("_sp"), "rows_attempted", "rows_succeeded", "rows_failed",
        F.col("status").alias("_status"), F.col("error").alias("_error"),
    )
    joined = f.join(s, f["file_path"] == s["_sp"], "left")
    refused = F.col("outcome") == REFUSED
    unrouted = F.col("kind").isNull()
    zero = F.lit(0).cast("long")
    receipts = joined.select(
        "file_path", "document_id",
        csv_document_type(F.col("kind")).alias("document_type"),
        F.when(refused | unrouted, F.lit("FAILED")).otherwise(F.coalesce("_status", F.lit("SUCCESS"))).alias("status"),
        F.when(refused | unrouted, zero).otherwise(F.coalesce("rows_attempted", zero)).alias("rows_attempted"),
        F.when(refused | unrouted, zero).otherwise(F.coalesce("rows_succeeded", zero)).alias("rows_succeeded"),
        F.when(refused | unrouted, zero).otherwise(F.coalesce("rows_failed", zero)).alias("rows_failed"),
        F.when(refused, F.lit(REFUSED_ERROR)).when(unrouted, F.lit(UNROUTED_ERROR)).otherwise(F.col("_error")).alias("error"),
        F.col("kind"), F.col("outcome"),
    )
    receipts = saved(receipts, "receipts")

    receive = receipts.select(
        "file_path", "document_id",
        F.when(F.col("outcome") == REFUSED, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(F.col("outcome") == REFUSED, F.lit(REFUSED_ERROR)).alias("error_message"),
    )
    parse = receipts.where(F.col("kind").isNull() & (F.col("outcome") != REFUSED)).select(
        "file_path", "document_id", F.lit("FAILED").alias("status"), F.lit(UNROUTED_ERROR).alias("error_message"),
    )
    persist = receipts.where(F.col("kind").isNotNull() & (F.col("outcome") != REFUSED)).select(
        "file_path", "document_id", "status", F.col("error").alias("error_message"),
        "rows_attempted", "rows_succeeded", "rows_failed",
    )
    runs = (
        record_runs(receive, batch.batch_id, "RECEIVE", batch.at)
        .unionByName(record_runs(parse, batch.batch_id, "PARSE_CSV", batch.at))
        .unionByName(record_runs(persist, batch.batch_id, "PERSIST", batch.at))
    )
    _append_runs(store, runs, batch)

    out = receipts.select(
        "file_path",
        (F.col("rows_succeeded") > 0).alias("success"),
        "document_id", "document_type", "status", "rows_attempted", "rows_succeeded", "rows_failed", "error",
        F.when(F.col("outcome") == REFUSED, F.concat(F.lit("Ingestion failed: "), F.col("error")))
        .when(F.col("kind").isNull(), F.lit(UNROUTED_ERROR))
        .otherwise(F.format_string("Processed %d/%d rows successfully", F.col("rows_succeeded"), F.col("rows_attempted")))
        .alias("message"),
    )
    return _write_receipts(store, out, batch)


def ingest_csv_folders(spark: SparkSession, store: Store, folders: list[str], mode: str = "clean",
                       batch: Batch | None = None) -> DataFrame:
    """Ingest the CSV files of drop ``folders`` (names ending in '.csv', no
    recursion): list and hash them, read their records by header, then
    :func:`ingest_csv` in path order. Returns one receipt per file."""
    files = list_files(spark, folders, "*.csv")
    files = saved(files.where(F.col("filename").endswith(".csv")), "listing")
    columns = tuple(dict.fromkeys(c for k in KINDS for c in L.CSV_COLUMNS[k]))
    records = saved(read_csv_records(spark, folders, columns, width=widest(files)), "csv-records")
    rows = {k: records.select("file_path", "row_num", *L.CSV_COLUMNS[k]) for k in KINDS}
    return ingest_csv(store, files, rows, mode, batch=batch)


# ---------------------------------------------------------------- documents

def ingest_documents(store: Store, docs: DataFrame, as_of, order: Column | None = None,
                     batch: Batch | None = None, min_chars: int = D.MIN_CHARS) -> DataFrame:
    """Gate, classify, register and extract one record per document text.

    ``docs``: file_path, filename, file_size_bytes, checksum, arrived_at,
    text, extract_error. Values are stored as written (no cleaning); a record
    that does not fit the store is rejected with a reason. A valid record
    whose id is stored, or taken by an earlier file, succeeds and adds nothing.
    """
    batch = batch or Batch()
    ord_col = order if order is not None else F.struct(F.col("file_path"))
    opened = ts_lit(as_of)
    # Every text is gated and classified once.
    base = saved(docs.select(
        "*", ord_col.alias("_ord"), D.document_type().alias("document_type"),
        (F.col("text").isNotNull() & (F.length("text") >= min_chars)).alias("_gate"),
    ), "documents")
    passing = base.where(F.col("_gate") & F.col("document_type").isNotNull())
    outcomes = saved(register_documents(passing, store.table("doc_registry"), ord_col, refuse_clashes=False), "outcomes")
    _register(store, passing, outcomes, "PDF")
    ranked = outcomes.join(passing.select("file_path", "_ord"), "file_path").select(F.col("file_path").alias("_op"), "document_id", "_ord")

    results = []
    for kind in KINDS:
        if kind == "ncr":
            rec = D.extract_ncrs(passing, opened, min_chars)
            err = D.ncr_record_error(rec)
        elif kind == "inspection":
            rec = D.extract_inspections(passing, min_chars)
            err = D.inspection_record_error(rec)
        else:
            rec = D.extract_maintenance(passing, min_chars)
            err = D.maintenance_record_error(rec)
        rec = rec.withColumn("error", err).join(ranked, F.col("file_path") == F.col("_op"), "left").drop("_op")
        typed = _document_facts(rec, kind).withColumn("row_num", F.lit(0).cast("long")).withColumnRenamed("_ord", "_order")
        typed = L.kept(typed, f"extracted-{kind}")
        new = L.first_valid_new(typed, store.table(FACT_TABLE[kind]), kind)
        store.append(FACT_TABLE[kind], _facts(new, kind, batch))
        results.append(typed.select("file_path", "document_id", F.lit(kind).alias("document_type"), "error"))

    extracted = results[0].unionByName(results[1]).unionByName(results[2])
    e = extracted.select(F.col("file_path").alias("_ep"), F.col("document_id").alias("_doc"),
                         F.col("document_type").alias("_dt"), F.col("error").alias("_err"))
    j = base.select(
        "file_path", F.col("text").isNull().alias("_no_text"), "extract_error", F.col("document_type").alias("_type"), "_gate",
    ).join(
        e, F.col("file_path") == F.col("_ep"), "left"
    )
    error = (
        F.when(F.col("_no_text"), F.coalesce(F.col("extract_error"), F.lit("No text extracted from PDF")))
        .when(~F.col("_gate"), F.lit(GATE_ERROR))
        .when(F.col("_type").isNull(), F.lit(UNTYPED_ERROR))
        .otherwise(F.col("_err"))
    )
    before_registry = F.col("_no_text") | ~F.col("_gate") | F.col("_type").isNull()
    receipts = j.select(
        "file_path",
        F.when(before_registry, F.lit(None).cast("string")).otherwise(F.col("_doc")).alias("document_id"),
        F.when(~before_registry, F.col("_dt")).alias("document_type"),
        error.alias("error"), before_registry.alias("_early"),
    ).withColumn("success", F.col("error").isNull())
    receipts = saved(receipts, "receipts")

    runs_in = receipts.select(
        "file_path", "document_id", "_early",
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.col("error").alias("error_message"),
        F.lit(1).alias("rows_attempted"),
        F.col("success").cast("long").alias("rows_succeeded"),
        (1 - F.col("success").cast("long")).alias("rows_failed"),
    )
    runs = record_runs(runs_in.where(F.col("_early")), batch.batch_id, "RECEIVE", batch.at).unionByName(
        record_runs(runs_in.where(~F.col("_early")), batch.batch_id, "PERSIST", batch.at)
    )
    _append_runs(store, runs, batch)

    out = receipts.select(
        "file_path", "success", "document_id", "document_type",
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.lit(1).cast("long").alias("rows_attempted"),
        F.col("success").cast("long").alias("rows_succeeded"),
        (1 - F.col("success").cast("long")).alias("rows_failed"),
        "error",
        F.when(F.col("success"), F.concat(F.lit("Processed "), F.col("document_type"), F.lit(" document successfully")))
        .otherwise(F.concat(F.lit("PDF processing failed: "), F.col("error"))).alias("message"),
    )
    return _write_receipts(store, out, batch)


def _document_facts(rec: DataFrame, kind: str) -> DataFrame:
    """Extracted records in the fact tables' shape, with their error and order."""
    cols = set(rec.columns)
    typed = {
        "inspection_date": iso_date("inspection_date"),
        "event_date": iso_date("event_date"),
    }
    out = [
        (typed[c] if c in typed and c in cols else (F.col(c) if c in cols else F.lit(None))).alias(c)
        for c in L.FACT_COLUMNS[kind]
    ]
    return rec.select("file_path", "document_id", "_ord", *out, "error")


# ---------------------------------------------------------------- mixed paths

RECEIPT_COLUMNS = (
    "file_path", "success", "document_id", "document_type", "rows_attempted", "rows_succeeded",
    "rows_failed", "errors", "message",
)


def ingest_paths(store: Store, paths: DataFrame, landing_files: DataFrame, doc_texts: DataFrame,
                 rows: dict[str, DataFrame], as_of, order: Column | None = None,
                 batch: Batch | None = None) -> DataFrame:
    """Ingest a mixed list of paths: CSVs as in :func:`ingest_csv`, PDFs as in
    :func:`ingest_documents`, anything else refused before any write.

    ``paths`` has ``file_path`` (and ``filename``). One receipt per path:
    file_path, success, document_id, document_type, rows_attempted,
    rows_succeeded, rows_failed, errors (NULL or one message), message.
    """
    batch = batch or Batch()
    p = paths.select("file_path", F.regexp_extract("file_path", r"([^/]*)$", 1).alias("_name"))
    p = p.withColumn("_kind", file_kind(F.col("_name")))
    csv_paths = p.where(F.col("_kind") == "csv").select("file_path")
    pdf_paths = p.where(F.col("_kind") == "pdf").select("file_path")
    csv_files = landing_files.join(csv_paths, "file_path", "left_semi")
    pdf_docs = doc_texts.join(pdf_paths, "file_path", "left_semi")

    csv_out = ingest_csv(store, csv_files, rows, "clean", order, Batch(batch.batch_id + "-csv", batch.loaded_at))
    pdf_out = ingest_documents(store, pdf_docs, as_of, order, Batch(batch.batch_id + "-pdf", batch.loaded_at))
    done = csv_out.unionByName(pdf_out).select(
        F.col("file_path").alias("_dp"), "success", "document_id", "document_type", "rows_attempted",
        "rows_succeeded", "rows_failed", "error", "message",
    )
    j = p.join(done, p["file_path"] == done["_dp"], "left")
    missing = F.col("_dp").isNull()
    unsupported = F.col("_kind") == "unknown"
    err = (
        F.when(missing & unsupported, F.concat(F.lit("Unsupported file type: "), F.col("_name")))
        .when(missing, F.concat(F.lit("File not found: "), F.col("file_path")))
        .otherwise(F.col("error"))
    )
    zero = F.lit(0).cast("long")
    out = j.select(
        "file_path",
        F.when(missing, F.lit(False)).otherwise(F.col("success")).alias("success"),
        "document_id",
        F.when(~missing, F.coalesce("document_type", F.when(F.col("_kind") == "pdf", "pdf"))).alias("document_type"),
        F.coalesce("rows_attempted", zero).alias("rows_attempted"),
        F.coalesce("rows_succeeded", zero).alias("rows_succeeded"),
        F.coalesce("rows_failed", zero).alias("rows_failed"),
        F.when(err.isNotNull(), F.array(err)).alias("errors"),
        F.when(missing, err).otherwise(F.col("message")).alias("message"),
    )
    store.append_batch("path_receipts", out, batch.batch_id, ("file_path",))
    return store.batch("path_receipts", batch.batch_id).select(*RECEIPT_COLUMNS)
