"""Contradicting inspections and lost records against plain Python over whole small tables."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from millrace import jobs
from millrace.catalog import read_table
from millrace.enums import RESULT_SYNONYMS

from . import pyref
from .test_loaders import inspection_error, maintenance_error, ncr_error


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def ordered(spark, folder, name):
    return sorted((r.asDict() for r in read_table(spark, folder, name).collect()), key=lambda r: (r["file_path"], r["row_num"]))


def test_results_that_contradict_the_limits(spark, folder):
    want, seen = defaultdict(Counter), set()
    for r in ordered(spark, folder, "inspection_rows"):
        key = pyref.clean_string(r["inspection_id"], 100)
        if inspection_error(r) or key in seen:
            continue
        seen.add(key)
        value, low, high = (pyref.normalize_decimal(r[c])[0] for c in ("measurement_value", "spec_min", "spec_max"))
        if not value or low is None and high is None:
            continue
        out = low is not None and value < low or high is not None and value > high
        result = pyref.status(r["result"], RESULT_SYNONYMS, "")[0]
        want[pyref.clean_string(r["supplier"], 200)] += Counter(checked=1, outside=int(out), passed=int(out and result == "PASS"), failed=int(not out and result == "FAIL"))
    got = {r.supplier: tuple(r)[1:] for r in jobs.spec_conformance(spark, folder).collect()}
    assert got == {k: tuple(c[x] for x in ("checked", "outside", "passed", "failed")) for k, c in want.items()} and want


def test_records_that_no_row_brought_in(spark, folder):
    want = []
    for kind, key, error in (("inspection", "inspection_id", inspection_error), ("ncr", "ncr_id", ncr_error), ("maintenance", "event_id", maintenance_error)):
        held = {r[key] for r in read_table(spark, folder, f"{kind}_facts").select(key).collect()}
        failed = defaultdict(list)
        for r in ordered(spark, folder, f"{kind}_rows"):
            name, why = pyref.clean_string(r[key], 100), error(r)
            if why:
                failed[name].append((r["file_path"], why))
            else:
                held.add(name)
        want += [(kind, k, len(v), len({path for path, _ in v}), v[0][1]) for k, v in failed.items() if k not in held]
    assert sorted(map(tuple, jobs.lost_records(spark, folder).collect()), key=str) == sorted(want, key=str) and want
