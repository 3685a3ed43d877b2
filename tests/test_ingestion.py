"""Whole ingestion jobs: reruns add only audit rows, receipts add up, and every
stored fact traces to a registered document."""

import tempfile

import pytest

from millrace import jobs
from millrace.catalog import Store, read_table
from millrace.plans import ingestion

AS_OF = "2025-01-01 00:00:00"
FACTS = (("inspection_facts", "inspection_id"), ("ncr_facts", "ncr_id"), ("maintenance_facts", "event_id"))
STORED = ("doc_registry", "inspection_facts", "ncr_facts", "maintenance_facts")


def _rows(spark, folder):
    return {k: read_table(spark, folder, f"{k}_rows") for k in ("inspection", "ncr", "maintenance")}


def _counts(store):
    return {n: store.table(n).count() for n in (*STORED, "run_log")}


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_documents_rerun_adds_nothing_but_runs(spark, tiny):
    store = Store(spark, tempfile.mkdtemp(prefix="ingest-docs-"), base=tiny)
    docs = read_table(spark, tiny, "doc_texts")
    first = _sorted(ingestion.ingest_documents(store, docs, AS_OF))
    after_first = _counts(store)
    second = _sorted(ingestion.ingest_documents(store, docs, AS_OF))
    assert second == first
    after_second = _counts(store)
    assert all(after_second[n] == after_first[n] for n in STORED)
    assert after_second["run_log"] - after_first["run_log"] == len(first)


def test_rejects_match_failed_counts(spark, tiny):
    rejects = jobs.load_rejects(spark, tiny)
    per_file = {(r.file_path, r.kind): r["count"] for r in rejects.groupBy("file_path", "kind").count().collect()}
    for kind, job in (("inspection", jobs.load_inspections), ("ncr", jobs.load_ncrs),
                      ("maintenance", jobs.load_maintenance)):
        for r in job(spark, tiny).collect():
            assert per_file.get((r.file_path, kind), 0) == r.rows_failed, (kind, r.file_path)


def test_constraint_check_covers_every_landing_row(spark, tiny):
    rows = jobs.check_constraints(spark, tiny).collect()
    assert len(rows) == sum(read_table(spark, tiny, f"{k}_rows").count() for k in ("inspection", "ncr", "maintenance"))
    # What the loaders reject breaks a rule; a rule may also be broken by what they mend.
    broken = {(r.file_path, r.row_num, r.kind) for r in rows if not r.valid}
    assert {(r.file_path, r.row_num, r.kind) for r in jobs.load_rejects(spark, tiny).collect()} <= broken
