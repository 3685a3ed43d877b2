"""A file keeps its outcome when it comes again, and a run that stopped half-way is
finished by the next one as if it had never stopped."""

import datetime as dt

import pytest

from millrace.catalog import SCHEMAS, Store
from millrace.operators.loaders import CSV_COLUMNS
from millrace.plans import ingestion

AT = dt.datetime(2024, 5, 1)
STORED = ("doc_registry", "inspection_facts", "ncr_facts", "maintenance_facts", "file_decisions")


@pytest.fixture
def batch(spark):
    """Made-up files: the second clashes with the first's name and size; the third holds
    the second's bytes under another name, so the second's document exists afterwards."""
    files = spark.createDataFrame(
        [("/a/inspection.csv", "inspection.csv", 9, "c1", AT), ("/b/inspection.csv", "inspection.csv", 9, "c2", AT),
         ("/c/inspection_2.csv", "inspection_2.csv", 9, "c2", AT)],
        "file_path string, filename string, file_size_bytes long, checksum string, arrived_at timestamp_ntz")
    columns = CSV_COLUMNS["inspection"]
    lines = [("/a/inspection.csv", 2, "I-1", "PASS"), ("/b/inspection.csv", 2, "I-2", "FAIL"), ("/c/inspection_2.csv", 2, "I-2", "FAIL"), ("/c/inspection_2.csv", 3, "I-3", "odd")]
    rows = {}
    for kind, names in CSV_COLUMNS.items():
        schema = "file_path string, row_num long, " + ", ".join(f"{c} string" for c in names)
        own = [(p, n, *({"inspection_id": i, "site": "S", "inspection_date": "2024-01-02", "result": r}.get(c) for c in columns)) for p, n, i, r in lines]
        rows[kind] = spark.createDataFrame(own if kind == "inspection" else [], schema)
    return files, rows


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_refused_file_stays_refused(spark, batch, tmp_path):
    store = Store(spark, str(tmp_path))
    first = found(ingestion.ingest_csv(store, *batch))
    assert [(r[0], r[2], r[4], r[5:8]) for r in first] == [
        ("/a/inspection.csv", "c1", "SUCCESS", (1, 1, 0)), ("/b/inspection.csv", None, "FAILED", (0, 0, 0)), ("/c/inspection_2.csv", "c2", "PARTIAL", (2, 1, 1))]
    counts = {n: store.table(n).count() for n in STORED}
    assert counts == {"doc_registry": 2, "inspection_facts": 2, "ncr_facts": 0, "maintenance_facts": 0, "file_decisions": 3}
    assert found(ingestion.ingest_csv(store, *batch)) == first
    assert {n: store.table(n).count() for n in STORED} == counts


class Stopping(Store):
    """A store that fails at its n-th write."""

    def __init__(self, *args, left):
        super().__init__(*args)
        self.left = left

    def _count(self):
        self.left -= 1
        if self.left < 0:
            raise InterruptedError

    def append(self, *args):
        self._count()
        super().append(*args)

    def append_batch(self, *args):
        self._count()
        super().append_batch(*args)


@pytest.mark.parametrize("writes", [1, 4, 9])
def test_a_stopped_run_is_finished_by_the_next(spark, batch, tmp_path, writes):
    clock = ingestion.Batch("one", AT)
    want = Store(spark, str(tmp_path / "whole"))
    receipts = found(ingestion.ingest_csv(want, *batch, batch=clock))
    with pytest.raises(InterruptedError):
        ingestion.ingest_csv(Stopping(spark, str(tmp_path / "cut"), left=writes), *batch, batch=clock)
    store = Store(spark, str(tmp_path / "cut"))
    assert found(ingestion.ingest_csv(store, *batch, batch=clock)) == receipts
    for name in (*STORED, "run_log", "rejects"):
        assert sorted(map(str, found(store.table(name)))) == sorted(map(str, found(want.table(name)))), name


def test_a_batch_reads_its_own_audit_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    row = spark.createDataFrame([("old", "/a", "inspection", 2, "e")], "batch_id string, file_path string, kind string, row_num long, error string")
    for batch_id in ("one", "two", "two"):
        store.append_batch("rejects", row, batch_id, ("file_path", "kind", "row_num"))
    assert sorted(r.batch_id for r in store.table("rejects").collect()) == ["one", "two"]
    assert all("batch_id=two" in f for f in store.batch("rejects", "two").inputFiles())
    assert store.table("rejects").columns == SCHEMAS["rejects"].names
    with pytest.raises(ValueError):
        store.append_batch("rejects", row, "../one", ("file_path",))
