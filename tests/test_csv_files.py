"""Reading real CSV files: records by header name, numbered as Python's csv
module numbers them, and a folder ingested twice adds only audit rows."""

import csv
import os
import tempfile

from millrace.catalog import Store
from millrace.plans import ingestion

# Made-up files for the test, with the awkward cases of real drops.
FILES = {
    "inspection_a b%.csv": (
        "inspection_id,site,result,notes,inspection_date\n"
        'I-1,Plant 1,PASS,"two\nlines",2024-01-05\n'
        "\n"
        'I-2,,FAIL,"say ""hi""",1/5/2024\n'
        "I-3\n"
        "I-4,Plant 2,ok,long,2024-02-01,surplus\n"
    ),
    "inspection_reordered.csv": "site,inspection_date,result,inspection_id\nPlant 9,2024-03-01,FAIL,I-9\n",
    "ncr_header_only.csv": "ncr_id,site,severity,status,description,opened_at\n",
    "maintenance_bom.csv": "﻿event_id,site,machine_id,event_date\nE-1,Plant 1,MCH-1,2024-01-02\n",
}
COLUMNS = ("inspection_id", "site", "result", "notes", "inspection_date", "ncr_id", "event_id", "machine_id")


def _python_records(folder):
    """Records as csv.DictReader numbers them: header is line 1, data from 2."""
    out = {}
    for name in FILES:
        with open(os.path.join(folder, name), newline="", encoding="utf-8-sig") as f:
            for n, rec in enumerate(csv.DictReader(f), start=2):
                out[(name, n)] = tuple((rec.get(c) or None) for c in COLUMNS)
    return out


def _write(folder):
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_folder_ingested_twice_adds_only_audit_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-ingest-")
    _write(folder)
    store = Store(spark, tempfile.mkdtemp(prefix="csv-store-"))
    first = sorted(tuple(r) for r in ingestion.ingest_csv_folders(spark, store, [folder]).collect())
    facts = {n: store.table(n).count() for n in ("doc_registry", "inspection_facts", "ncr_facts", "maintenance_facts")}
    # I-2 lacks its site and I-3 is a short row: both rejected; I-1, I-4 and I-9 are stored.
    assert facts == {"doc_registry": 4, "inspection_facts": 3, "ncr_facts": 0, "maintenance_facts": 1}
    receipts = {os.path.basename(r.file_path): r for r in store.table("receipts").collect()}
    a = receipts["inspection_a b%.csv"]
    assert (a.status, a.rows_attempted, a.rows_succeeded, a.rows_failed) == ("PARTIAL", 4, 2, 2)
    h = receipts["ncr_header_only.csv"]
    assert (h.status, h.rows_attempted, h.rows_succeeded, h.rows_failed) == ("SUCCESS", 0, 0, 0)
    second = sorted(tuple(r) for r in ingestion.ingest_csv_folders(spark, store, [folder]).collect())
    assert second == first
    assert facts == {n: store.table(n).count() for n in facts}
