"""NCR history, updates and links against plain Python over whole small tables."""

import pytest

from millrace.catalog import Store, read_table
from millrace.enums import NCR_STATUS_SYNONYMS, SEVERITY_SYNONYMS
from millrace.plans import lifecycle

from . import pyref
from .test_loaders import ncr_error


@pytest.fixture(params=["sf001", "odd"])
def tables(spark, request):
    folder = request.getfixturevalue(request.param)
    names = ("ncr_facts", "ncr_rows", "landing_files", "inspection_facts")
    return folder, {n: read_table(spark, folder, n) for n in names}


def reports(tables):
    """The accepted rows of first copies as (time, file, line, row), by cleaned NCR id."""
    copies, found = {}, {}
    for f in tables["landing_files"].collect():
        copies.setdefault(f.checksum, []).append((f.arrived_at, f.file_path))
    at = {path: time for time, path in map(min, copies.values())}
    for r in {(r.file_path, r.row_num): r.asDict() for r in tables["ncr_rows"].collect()}.values():
        if r["file_path"] in at and ncr_error(r) is None:
            r["status"] = pyref.status(r["status"], NCR_STATUS_SYNONYMS, "")[0]
            r["severity"] = pyref.status(r["severity"], SEVERITY_SYNONYMS, "")[0]
            found.setdefault(pyref.clean_string(r["ncr_id"], 100), []).append((at[r["file_path"]], r["file_path"], r["row_num"], r))
    return found


def test_history(spark, tables):
    _, t = tables
    found = {k: [(a, 1, f, n, r["status"], r["severity"]) for a, f, n, r in v] for k, v in reports(t).items()}
    for n in t["ncr_facts"].collect():
        found.setdefault(n.ncr_id, []).append((n.created_at, 0, "", 0, n.status, n.severity))
    want = []
    for key, rows in found.items():
        runs = []
        for at, stored, path, _, status, severity in {r[0]: r for r in sorted(rows)}.values():
            if runs and runs[-1][3:5] == [status, severity]:
                runs[-1][6] += 1
            else:
                if runs:
                    runs[-1][2] = at
                runs.append([key, at, None, status, severity, path if stored else None, 1])
        want += map(tuple, runs)
    got = lifecycle.ncr_history(t["ncr_facts"], t["ncr_rows"], t["landing_files"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_updates(spark, tables, tmp_path):
    folder, t = tables
    stored, want = {n.ncr_id: n for n in t["ncr_facts"].collect()}, {}
    for key, rows in reports(t).items():
        at, _, _, r = max(rows, key=lambda x: x[:3])
        old = stored.get(key)
        if old and at > old.updated_at:
            closed = pyref.normalize_datetime(r["closed_at"])[0] or pyref.normalize_datetime(r["close_out_date"])[0]
            want[key] = (r["status"], r["severity"], pyref.normalize_datetime(r["reviewed_at"])[0] or old.reviewed_at,
                         closed or (None if r["status"] in ("OPEN", "IN_REVIEW") else old.closed_at),
                         pyref.clean_string(r["root_cause"]) or old.root_cause, pyref.clean_string(r["corrective_action"]) or old.corrective_action, at)
    store = Store(spark, str(tmp_path), base=folder)
    assert {r.ncr_id: tuple(r)[1:] for r in lifecycle.update_ncrs(store, t["ncr_rows"], t["landing_files"]).collect()} == want and want
    after = {n.ncr_id: n for n in store.table("ncr_facts").collect()}
    assert len(after) == store.table("ncr_facts").count() == len(stored)
    for key, old in stored.items():
        new = dict(zip(lifecycle.UPDATED, want.get(key, ())))
        assert after[key].asDict() == old.asDict() | new
    assert lifecycle.update_ncrs(store, t["ncr_rows"], t["landing_files"]).count() == 0


def test_links(spark, tables, tmp_path):
    folder, t = tables
    stored = {n.ncr_id: n.linked_inspection_id for n in t["ncr_facts"].collect()}
    known = {r.inspection_id for r in t["inspection_facts"].collect()}
    refs = {}
    for r in sorted((r.asDict() for r in t["ncr_rows"].collect()), key=lambda r: (r["file_path"], r["row_num"])):
        key, ref = pyref.clean_string(r["ncr_id"], 100), pyref.clean_string(r["linked_inspection_id"])
        if ref and key in stored and stored[key] is None and ncr_error(r) is None:
            refs.setdefault(key, []).append(ref)
    want = {k: (next((x for x in v if x in known), None), len(set(v))) for k, v in refs.items()}
    store = Store(spark, str(tmp_path), base=folder)
    assert {r.ncr_id: tuple(r)[1:] for r in lifecycle.relink_ncrs(store, t["ncr_rows"]).collect()} == want and want
    links = {k: stored[k] or want.get(k, (None,))[0] for k in stored}
    for _ in range(2):
        assert {n.ncr_id: n.linked_inspection_id for n in store.table("ncr_facts").collect()} == links
        again = lifecycle.relink_ncrs(store, t["ncr_rows"]).collect()
        assert all(r.linked_inspection_id is None for r in again)
