"""Loads against a row-by-row Python load over the same rows, and the
registration rounds against a sequential walk."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from millrace.catalog import read_table
from millrace.enums import NCR_STATUS_SYNONYMS, RESULT_SYNONYMS, SEVERITY_SYNONYMS
from millrace.operators import loaders as L
from millrace.operators.normalize import link_inspections
from millrace.sources import registry as R

from . import pyref

INS_REQ = ("inspection_id", "site", "inspection_date", "result")
NCR_REQ = ("ncr_id", "site", "severity", "status", "description", "opened_at")
MNT_REQ = ("event_id", "site", "machine_id", "event_date")


def _missing(row, fields):
    n = row["row_num"]
    return [f"Row {n}: Missing required field '{f}'" for f in fields if row[f] is None or row[f].strip() == ""]


def _fits(d, p, s):
    return d is None or abs(d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)) < Decimal(10) ** (p - s)


def inspection_error(row):
    n = row["row_num"]
    miss = _missing(row, INS_REQ)
    if miss:
        return f"Row {n}: " + "; ".join(miss)
    errs = [
        pyref.normalize_date(row["inspection_date"])[1],
        pyref.status(row["result"], RESULT_SYNONYMS, "inspection result")[1],
    ]
    mv = row["measurement_value"]
    value = unit = None
    if mv is not None and mv != "":
        value, unit, e = pyref.normalize_unit(mv, row["measurement_unit"])
        errs.append(e)
    smin, e1 = pyref.normalize_decimal(row["spec_min"])
    smax, e2 = pyref.normalize_decimal(row["spec_max"])
    errs += [e1, e2]
    first = next((e for e in errs if e), None)
    if first:
        return f"Row {n}: Normalization failed: {first}"
    if not _fits(value, 10, 4):
        return f"Row {n}: numeric field overflow"
    if unit is not None and len(unit) > 20:
        return f"Row {n}: value too long for type character varying(20)"
    if not _fits(smin, 10, 4) or not _fits(smax, 10, 4):
        return f"Row {n}: numeric field overflow"
    return None


def ncr_error(row):
    n = row["row_num"]
    miss = _missing(row, NCR_REQ)
    if miss:
        return f"Row {n}: " + "; ".join(miss)
    errs = [
        pyref.status(row["severity"], SEVERITY_SYNONYMS, "NCR severity")[1],
        pyref.status(row["status"], NCR_STATUS_SYNONYMS, "NCR status")[1],
        pyref.normalize_datetime(row["opened_at"])[1],
        pyref.normalize_datetime(row["reviewed_at"])[1],
        pyref.normalize_datetime(row["closed_at"])[1],
    ]
    first = next((e for e in errs if e), None)
    return f"Row {n}: {first}" if first else None


def maintenance_error(row):
    n = row["row_num"]
    miss = _missing(row, MNT_REQ)
    if miss:
        return f"Row {n}: " + "; ".join(miss)
    down, e2 = pyref.normalize_decimal(row["downtime_hours"])
    first = pyref.normalize_date(row["event_date"])[1] or e2
    if first:
        return f"Row {n}: {first}"
    if not _fits(down, 6, 2):
        return f"Row {n}: numeric field overflow"
    return None


def python_load(rows, stored_keys, key, limit, error_of):
    """Per file summary and the new keys with their (file, row), walking rows in order."""
    summary, seen, new = {}, set(stored_keys), {}
    for row in sorted(rows, key=lambda r: (r["file_path"], r["row_num"])):
        s = summary.setdefault(row["file_path"], [0, 0, []])
        s[0] += 1
        err = error_of(row)
        if err:
            s[1] += 1
            s[2].append(err)
            continue
        k = pyref.clean_string(row[key], limit)
        if k not in seen:
            seen.add(k)
            new[k] = (row["file_path"], row["row_num"])
    out = {}
    for path, (att, failed, errs) in summary.items():
        ok = att - failed
        status = "SUCCESS" if failed == 0 else ("PARTIAL" if ok > 0 else "FAILED")
        out[path] = (att, ok, failed, status, "; ".join(errs[:10]) if errs else None)
    return out, new


CASES = [
    ("inspection", "inspection_id", 100, inspection_error),
    ("ncr", "ncr_id", 100, ncr_error),
    ("maintenance", "event_id", 100, maintenance_error),
]


@pytest.mark.parametrize("kind, key, limit, error_of", CASES)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_clean_load_matches_row_by_row(spark, request, where, kind, key, limit, error_of):
    folder = request.getfixturevalue(where)
    rows_df = read_table(spark, folder, f"{kind}_rows")
    stored = read_table(spark, folder, {"inspection": "inspection_facts", "ncr": "ncr_facts",
                                        "maintenance": "maintenance_facts"}[kind])
    if kind == "inspection":
        records = L.inspection_records(rows_df)
    elif kind == "ncr":
        records = L.ncr_records(rows_df, read_table(spark, folder, "inspection_facts"))
    else:
        records = L.maintenance_records(rows_df)
    records = L.kept(records, "records")
    got_summary = {
        r.file_path: (r.rows_attempted, r.rows_succeeded, r.rows_failed, r.status, r.error)
        for r in L.load_summary(records).collect()
    }
    got_new = {r[key]: (r.file_path, r.row_num) for r in L.first_valid_new(records, stored, kind).collect()}
    rows = [r.asDict() for r in rows_df.collect()]
    keys = {r[0] for r in stored.select(key).collect()}
    exp_summary, exp_new = python_load(rows, keys, key, limit, error_of)
    assert got_summary == exp_summary
    assert got_new == exp_new


def test_links_resolve_only_to_known_inspections(spark, sf001):
    ncr = read_table(spark, sf001, "ncr_rows")
    ins = read_table(spark, sf001, "inspection_facts")
    known = {r[0] for r in ins.select("inspection_id").collect()}
    recs = L.ncr_records(ncr, ins).collect()
    assert len(recs) == ncr.count()
    for r in recs:
        assert r.linked_inspection_id is None or r.linked_inspection_id in known


@pytest.mark.parametrize("kind", ["inspection", "ncr", "maintenance"])
def test_raw_load_counts_reconcile(spark, sf001, kind):
    rows = read_table(spark, sf001, f"{kind}_rows")
    fact = {"inspection": "inspection_facts", "ncr": "ncr_facts", "maintenance": "maintenance_facts"}[kind]
    stored = read_table(spark, sf001, fact)
    if kind == "inspection":
        recs = L.inspection_records_raw(rows, stored)
    elif kind == "ncr":
        recs = L.ncr_records_raw(rows, stored, read_table(spark, sf001, "inspection_facts"))
    else:
        recs = L.maintenance_records_raw(rows, stored)
    recs = recs.cache()
    s = L.load_summary(recs, 5).collect()
    assert all(r.rows_attempted == r.rows_succeeded + r.rows_failed for r in s)
    new = L.raw_new(recs, kind)
    key = L.KEY[kind]
    assert new.count() == new.select(key).distinct().count()
    assert new.join(stored.select(key), key, "left_semi").count() == 0
    # A row with a stored key is skipped and succeeds whatever it holds.
    skipped_stored = recs.join(stored.select(key), key, "left_semi")
    assert skipped_stored.where(F.col("error").isNotNull()).count() == 0


def sequential_registration(files, registry):
    """The registration rule walked file by file."""
    by_checksum = {c: i for i, c, _, _ in registry}
    names = {(n, s) for _, _, n, s in registry}
    out = {}
    for path, name, size, checksum in files:
        if checksum in by_checksum:
            out[path] = ("existing", by_checksum[checksum])
        elif (name, size) in names:
            out[path] = ("refused", None)
        else:
            out[path] = ("new", checksum)
            by_checksum[checksum] = checksum
            names.add((name, size))
    return out


def test_registration_rounds_match_sequential_walk(spark):
    rng = random.Random(7)
    names = ["a.csv", "b.csv", "c.csv", "d.csv"]
    for trial in range(6):
        registry = [("r1", "r1", "a.csv", 10)] if trial % 2 else []
        files = []
        for i in range(25):
            name = rng.choice(names)
            checksum = rng.choice(["r1", "c1", "c2", "c3", "c4", "c5"])
            size = {"r1": 10, "c1": 10, "c2": 10, "c3": 20, "c4": 20, "c5": 30}[checksum]
            files.append((f"/in/{i:03d}/{name}", name, size, checksum))
        reg_df = spark.createDataFrame(
            [(i, c, n, s) for i, c, n, s in registry] or [("x", "x", "x", -5)],
            "id string, checksum string, filename string, file_size_bytes long",
        ).where(F.lit(bool(registry)))
        files_df = spark.createDataFrame(files, "file_path string, filename string, file_size_bytes long, checksum string")
        got = {r.file_path: (r.outcome, r.document_id) for r in R.register_documents(files_df, reg_df).collect()}
        assert got == sequential_registration(sorted(files), registry), trial


def test_many_copies_of_a_refused_file_settle(spark):
    first = ("/in/0.csv", "a.csv", 10, "c1")
    copies = [(f"/in/{i:05d}/a.csv", "a.csv", 10, "c2") for i in range(1, 600)]
    renamed = [("/in/5/b.csv", "b.csv", 10, "c2"), *((f"/in/6/{i:05d}.csv", f"{i}.csv", 10, "c3") for i in range(400))]
    files = [first, *copies, *renamed]
    registry = [("x", "x", f"{i}.csv", 10) for i in range(399)]
    got = {r.file_path: (r.outcome, r.document_id) for r in R.register_documents(
        spark.createDataFrame(files, "file_path string, filename string, file_size_bytes long, checksum string"),
        spark.createDataFrame(registry, "id string, checksum string, filename string, file_size_bytes long")).collect()}
    assert got == sequential_registration(sorted(files), registry)


def test_a_raw_row_without_a_result_fails(spark):
    columns = dict.fromkeys(L.RAW_INPUT["inspection"]) | {"inspection_id": "I1", "site": "S", "inspection_date": "2024-01-02"}
    schema = "file_path string, row_num long, " + ", ".join(f"{c} string" for c in columns)
    rows = spark.createDataFrame([("/a.csv", 2, *columns.values())], schema)
    stored = spark.createDataFrame([], "inspection_id string")
    assert "inspection_result" in L.inspection_records_raw(rows, stored).first().error


def test_rows_without_a_link_spread_over_tasks(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = own.range(400).selectExpr("'a.csv' AS file_path", "id AS row_num", "if(id = 7, 'I7', NULL) AS ref")
    linked = link_inspections(rows, "ref", own.createDataFrame([("I7",), ("I8",)], "inspection_id string"))
    found = linked.select("row_num", "ref_linked", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 400 and [r.row_num for r in found if r.ref_linked] == [7]
    tasks = [r.task for r in found]
    assert max(tasks.count(t) for t in tasks) < 200
