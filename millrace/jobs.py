"""Every job as ``fn(spark, data_dir) -> DataFrame`` over a folder of tables.

``data_dir`` holds one ``<table>.parquet`` per table of the landing and store
layers. Jobs that write (loads, ingestion) never touch ``data_dir``: they open
a new store under the session's checkpoint folder, layered over ``data_dir``,
and return a DataFrame over what they wrote.

Default parameters are the documented ones; ``AS_OF`` fixes the clock so that
results do not depend on when a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import functions as fn
from .catalog import FACT_TABLE, Store, layered_store, read_table, spread
from .functions import ts_lit
from .operators import constraints
from .operators import documents as docs_op
from .operators import loaders as loaders_op
from .operators import normalize as norm_op
from .plans import conflicts, health, ingestion, lifecycle, outcomes, scorecard
from .plans import questions as q
from .session import new_work_dir, saved
from .sources import listing, registry
from . import streaming

# Fixed clocks of the reports, so that results do not depend on when a job runs.
AS_OF = "2025-01-01 00:00:00"
TRENDS_AS_OF = "2024-12-31 00:00:00"
RUNS_AS_OF = "2025-01-20 00:00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- questions

def failed_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.failed_inspections(_t(spark, data_dir, "inspection_facts"), _t(spark, data_dir, "doc_registry"))


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.recent_failures(_t(spark, data_dir, "inspection_facts"), _t(spark, data_dir, "doc_registry"))


def open_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.open_ncrs(_t(spark, data_dir, "ncr_facts"), _t(spark, data_dir, "doc_registry"), AS_OF, 30)


def severity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.severity_breakdown(_t(spark, data_dir, "ncr_facts"), AS_OF, 30)


def severity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.severity_share(_t(spark, data_dir, "ncr_facts"), AS_OF, 30)


def overdue_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overdue_by_supplier(_t(spark, data_dir, "ncr_facts"), AS_OF, 30)


def overdue_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.overdue_ncrs(
        _t(spark, data_dir, "ncr_facts"), _t(spark, data_dir, "inspection_facts"),
        _t(spark, data_dir, "doc_registry"), AS_OF, 30,
    )


def days_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.with_days_open(_t(spark, data_dir, "ncr_facts"), AS_OF).select("ncr_id", "days_open")


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_suppliers(_t(spark, data_dir, "inspection_facts"))


def top_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_parts(_t(spark, data_dir, "inspection_facts"))


def top_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_machines(_t(spark, data_dir, "maintenance_facts"))


def machine_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.machine_failure_correlation(
        _t(spark, data_dir, "maintenance_facts"), _t(spark, data_dir, "inspection_facts")
    )


def evidence_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.evidence_chain(
        _t(spark, data_dir, "ncr_facts"), _t(spark, data_dir, "inspection_facts"),
        _t(spark, data_dir, "doc_registry"), AS_OF,
    )


def evidence_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.evidence_nested(
        _t(spark, data_dir, "ncr_facts"), _t(spark, data_dir, "inspection_facts"),
        _t(spark, data_dir, "doc_registry"), AS_OF,
    )


def ingestion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.ingestion_runs(_t(spark, data_dir, "run_log"), _t(spark, data_dir, "doc_registry"))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.failed_runs(_t(spark, data_dir, "run_log"), _t(spark, data_dir, "doc_registry"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.recent_runs(_t(spark, data_dir, "run_log"), _t(spark, data_dir, "doc_registry"))


def failure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.failure_trends(_t(spark, data_dir, "inspection_facts"), "week", TRENDS_AS_OF)


def failure_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.failure_trends(_t(spark, data_dir, "inspection_facts"), "month", TRENDS_AS_OF)


def trailing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.trailing_trends(_t(spark, data_dir, "inspection_facts"), TRENDS_AS_OF, "month")


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.stage_summary(_t(spark, data_dir, "run_log"), RUNS_AS_OF, 7)


def document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.document_status(_t(spark, data_dir, "doc_registry"), _t(spark, data_dir, "run_log"))


def ingestion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.ingestion_totals(_t(spark, data_dir, "doc_registry"), _t(spark, data_dir, "run_log"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("doc_registry", "run_log", "inspection_facts", "ncr_facts", "maintenance_facts")
    return q.table_counts({n: _t(spark, data_dir, n) for n in names})


def browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.documented_listings(
        _t(spark, data_dir, "doc_registry"), _t(spark, data_dir, "run_log"),
        _t(spark, data_dir, "inspection_facts"), _t(spark, data_dir, "ncr_facts"),
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.site_scorecard(*[_t(spark, data_dir, n) for n in ("inspection_facts", "ncr_facts", "maintenance_facts")])


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = {"inspections": "inspection_facts", "ncrs": "ncr_facts", "maintenance_events": "maintenance_facts"}
    return scorecard.provenance_audit(
        _t(spark, data_dir, "doc_registry"), _t(spark, data_dir, "run_log"), {c: _t(spark, data_dir, t) for c, t in facts.items()})


def failure_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.failure_followup(_t(spark, data_dir, "inspection_facts"), _t(spark, data_dir, "ncr_facts"))


def ncr_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.ncr_recurrence(_t(spark, data_dir, "ncr_facts"), _t(spark, data_dir, "inspection_facts"))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.machine_reliability(_t(spark, data_dir, "maintenance_facts"))


# ---------------------------------------------------------------- later reports

def spec_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.spec_conformance(_rows(spark, data_dir, "inspection"))


def inspection_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.inspection_conflicts(_rows(spark, data_dir, "inspection"), _t(spark, data_dir, "inspection_facts"))


def ncr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.ncr_history(_t(spark, data_dir, "ncr_facts"), _rows(spark, data_dir, "ncr"), _t(spark, data_dir, "landing_files"))


def update_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.update_ncrs(_store(spark, data_dir, "update-ncrs"), _rows(spark, data_dir, "ncr"), _t(spark, data_dir, "landing_files"))


def relink_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.relink_ncrs(_store(spark, data_dir, "relink-ncrs"), _rows(spark, data_dir, "ncr"))


# ---------------------------------------------------------------- cleaning

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracted document texts, spread over the cluster's cores."""
    return spread(_t(spark, data_dir, "doc_texts"))


def _rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The landing rows of one record kind, spread over the cluster's cores."""
    return spread(_t(spark, data_dir, f"{kind}_rows"))


def _store(spark: SparkSession, data_dir: str, label: str) -> Store:
    """A fresh writable store layered over ``data_dir``, under the checkpoint folder."""
    return layered_store(spark, data_dir, new_work_dir(spark, label))


def clean_string(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, "inspection")
    return rows.select("file_path", "row_num", fn.clean_string("supplier", 200).alias("supplier"))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_date("inspection_date")
    return _rows(spark, data_dir, "inspection").select(
        "file_path", "row_num", r["value"].alias("inspection_date"), r["error"].alias("error")
    )


def normalize_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_datetime("opened_at")
    return _rows(spark, data_dir, "ncr").select(
        "file_path", "row_num", r["value"].alias("opened_at"), r["error"].alias("error")
    )


def normalize_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_decimal("measurement_value")
    return _rows(spark, data_dir, "inspection").select(
        "file_path", "row_num", r["value"].alias("value"), r["error"].alias("error")
    )


def normalize_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_unit("measurement_value", "measurement_unit")
    return _rows(spark, data_dir, "inspection").select(
        "file_path", "row_num", r["value"].alias("measurement_value"), r["unit"].alias("measurement_unit"),
        r["error"].alias("error"),
    )


def normalize_result(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_result("result")
    return _rows(spark, data_dir, "inspection").select(
        "file_path", "row_num", r["value"].alias("result"), r["error"].alias("error")
    )


def normalize_ncr_status(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_ncr_status("status")
    return _rows(spark, data_dir, "ncr").select(
        "file_path", "row_num", r["value"].alias("status"), r["error"].alias("error")
    )


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fn.normalize_severity("severity")
    return _rows(spark, data_dir, "ncr").select(
        "file_path", "row_num", r["value"].alias("severity"), r["error"].alias("error")
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_op.validate_required(_rows(spark, data_dir, "inspection"))


def normalize_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_op.normalize_inspections(_rows(spark, data_dir, "inspection"))


def normalize_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_op.normalize_ncrs(_rows(spark, data_dir, "ncr"))


def normalize_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_op.normalize_maintenance(_rows(spark, data_dir, "maintenance"))


def resolve_inspection_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_op.resolve_inspection_links(_rows(spark, data_dir, "ncr"), _t(spark, data_dir, "inspection_facts"))


def _clean_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "inspection": loaders_op.inspection_records(_rows(spark, data_dir, "inspection")),
        "ncr": loaders_op.ncr_records(_rows(spark, data_dir, "ncr"), _t(spark, data_dir, "inspection_facts")),
        "maintenance": loaders_op.maintenance_records(_rows(spark, data_dir, "maintenance")),
    }


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row with the rules of the store that it breaks."""
    inspections = _t(spark, data_dir, "inspection_facts")
    parts = [constraints.check_constraints(_rows(spark, data_dir, k), k, inspections) for k in constraints.RULES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [loaders_op.rejects(r).drop("document_id") for r in _clean_records(spark, data_dir).values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("file_path", "row_num", "kind", "error")


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing rows per kind and error class, with the files they came from."""
    return health.rejects_by_reason(load_rejects(spark, data_dir))


def lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that no landing row brought into the store, with their first error."""
    records = {
        "inspection": loaders_op.inspection_records(_rows(spark, data_dir, "inspection")),
        "ncr": loaders_op.checked_ncrs(_rows(spark, data_dir, "ncr")),
        "maintenance": loaders_op.maintenance_records(_rows(spark, data_dir, "maintenance")),
    }
    return health.lost_records(records, {k: _t(spark, data_dir, FACT_TABLE[k]) for k in records})


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and month of arrival, landing rows dated over two months before their file arrived."""
    return health.late_arrivals(
        {k: _rows(spark, data_dir, k) for k in ("inspection", "ncr", "maintenance")},
        _t(spark, data_dir, "landing_files"),
    )


# ---------------------------------------------------------------- loads

def _load(spark: SparkSession, data_dir: str, kind: str, mode: str) -> DataFrame:
    """Load one kind's landing rows into a store over ``data_dir``; return the per-file summary."""
    store = _store(spark, data_dir, f"load-{kind}-{mode}")
    batch = ingestion.Batch()
    records, new = loaders_op.load(
        kind, mode, _rows(spark, data_dir, kind), store.table(FACT_TABLE[kind]), store.table("inspection_facts"))
    store.append(FACT_TABLE[kind], ingestion._facts(new, kind, batch))
    store.append_batch("rejects", loaders_op.rejects(records), batch.batch_id, ("file_path", "kind", "row_num"))
    summary = saved(loaders_op.load_summary(records, 10 if mode == "clean" else 5), "summary")
    cols = ["file_path", "rows_attempted", "rows_succeeded", "rows_failed", "status"]
    return summary.select(*cols, *(["error"] if mode == "clean" else []))


def load_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "inspection", "clean")


def load_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "ncr", "clean")


def load_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "maintenance", "clean")


def load_inspections_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "inspection", "raw")


def load_ncrs_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "ncr", "raw")


def load_maintenance_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "maintenance", "raw")


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection rows a load appends: first valid row per new key; appended once."""
    store = _store(spark, data_dir, "append-if-absent")
    _, new = loaders_op.load(
        "inspection", "clean", _rows(spark, data_dir, "inspection"), store.table("inspection_facts"), store.table("inspection_facts"))
    new = saved(new, "new-inspections")
    store.append("inspection_facts", ingestion._facts(new, "inspection", ingestion.Batch()))
    return new.select("inspection_id", "file_path", "row_num")


# ---------------------------------------------------------------- files and registry

def scan_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files of each landing folder, in path order."""
    return listing.scan_folder(_t(spark, data_dir, "landing_files")).orderBy("file_path")


def _all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["file_path", "filename", "file_size_bytes", "checksum", "arrived_at"]
    return _t(spark, data_dir, "landing_files").select(*cols).unionByName(
        _t(spark, data_dir, "doc_texts").select(*cols)
    )


def file_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_files(spark, data_dir).select("file_path", listing.file_kind(F.col("filename")).alias("kind"))


def route_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "landing_files").select("file_path", listing.route_csv("filename").alias("record_kind"))


def pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction results per document: text or the reason it failed."""
    d = _t(spark, data_dir, "doc_texts")
    return d.select(
        "file_path", "text", F.col("extract_error").alias("error"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        (F.size(F.split(F.coalesce("text", F.lit("")), "\n")) - 1).cast("long").alias("n_lines"),
        F.col("text").isNotNull().alias("ok"),
    )


def register_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "register")
    files = _t(spark, data_dir, "landing_files")
    order = F.struct("arrived_at", "file_path")
    outcomes = registry.register_documents(files, store.table("doc_registry"), order).checkpoint()
    store.append("doc_registry", registry.registry_rows(files, outcomes, "CSV"))
    return outcomes.select("file_path", "document_id", "outcome")


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a PENDING retry run for every document whose latest run failed."""
    store = _store(spark, data_dir, "record-runs")
    runs = _t(spark, data_dir, "run_log").where(F.col("document_id").isNotNull())
    latest = runs.groupBy("document_id").agg(
        F.max_by(F.struct("stage", "status"), F.struct("started_at", "run_id")).alias("_last")
    )
    retry = latest.where(F.col("_last.status").isin("FAILED", "PARTIAL")).select(
        F.col("document_id").alias("file_path"), "document_id", F.lit("PENDING").alias("status"),
    )
    batch = ingestion.Batch()
    out = registry.record_runs(retry, batch.batch_id, "RECEIVE", ts_lit(RUNS_AS_OF)).checkpoint()
    store.append_batch("run_log", out, batch.batch_id, ("run_id", "stage", "metadata"))
    return out


# ---------------------------------------------------------------- documents

def text_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_op.text_gate(_t(spark, data_dir, "doc_texts"))


def classify_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_op.classify_document(_docs(spark, data_dir))


def extract_ncrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_op.extract_ncrs(_docs(spark, data_dir), ts_lit(AS_OF)).select(
        "ncr_id", "file_path", "site", "supplier", "part_number", "severity", "status", "description", "opened_at"
    )


def extract_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_op.extract_inspections(_docs(spark, data_dir)).select(
        "inspection_id", "file_path", "site", "part_number", "part_description", "supplier", "inspector",
        "inspection_date", "result", "measurement_value", "spec_min", "spec_max",
    )


def extract_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_op.extract_maintenance(_docs(spark, data_dir)).select(
        "event_id", "file_path", "site", "machine_id", "machine_description", "event_type", "event_date",
        "technician", "downtime_hours", "description",
    )


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "ingest-documents")
    out = ingestion.ingest_documents(store, _docs(spark, data_dir), AS_OF)
    return out.select("file_path", "document_id", "document_type", "success", "rows_attempted", "rows_succeeded", "error")


def document_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = ingest_documents(spark, data_dir)
    return receipts.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(F.col("success")).alias("total_success"),
        F.count_if(~F.col("success")).alias("total_failed"),
    )


# ---------------------------------------------------------------- whole ingestion

RECEIPT = ("file_path", "document_id", "document_type", "status", "rows_attempted", "rows_succeeded",
           "rows_failed", "error")


def _row_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {k: _rows(spark, data_dir, k) for k in ("inspection", "ncr", "maintenance")}


def _ingest_folder(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    store = _store(spark, data_dir, f"ingest-csv-{mode}")
    files = _t(spark, data_dir, "landing_files").where(F.col("filename").endswith(".csv"))
    out = ingestion.ingest_csv(store, files, _row_tables(spark, data_dir), mode)
    return out.select(*RECEIPT)


def ingest_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_folder(spark, data_dir, "clean")


def ingest_csv_folder_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_folder(spark, data_dir, "raw")


def ingest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "ingest-paths")
    landing = _t(spark, data_dir, "landing_files")
    texts = _t(spark, data_dir, "doc_texts")
    paths = landing.select("file_path").unionByName(texts.select("file_path"))
    return ingestion.ingest_paths(store, paths, landing, texts, _row_tables(spark, data_dir), AS_OF)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrival notices of ``data_dir`` (CSV listings and document
    texts) into a fresh store until drained; the receipt of every file."""
    store = _store(spark, data_dir, "ingest-stream")
    notices = streaming.arrival_stream(spark, data_dir, "landing_files.parquet", "doc_texts.parquet")
    progress = new_work_dir(spark, "ingest-stream-progress")
    query = streaming.ingest_stream(store, notices, _row_tables(spark, data_dir), progress, AS_OF)
    query.awaitTermination()
    return streaming.stream_receipts(store)
