"""Follow-up of failures on small tables with expected rows written by hand."""

import datetime as dt
from decimal import Decimal

from millrace.plans import outcomes

INSPECTIONS = "inspection_id string, site string, supplier string, part_number string, inspection_date date, result string"
NCRS = "ncr_id string, linked_inspection_id string, supplier string, part_number string, status string, opened_at timestamp_ntz, closed_at timestamp_ntz"


def day(n):
    return dt.date(2024, 3, n)


def test_next_failure_leaves_out_the_own_inspection(spark):
    inspections = spark.createDataFrame([
        ("i1", "s", "A", "p", day(5), "FAIL"), ("i2", "s", "A", "p", day(8), "FAIL"), ("i3", "s", "A", "p", day(8), "FAIL"),
        ("i4", "s", "A", "p", day(9), "PASS"), ("i5", "s", "A", "p", day(12), "FAIL"), ("i6", "s", "a", "p", day(6), "FAIL"), ("i7", "s", None, "p", day(7), "FAIL")], INSPECTIONS)
    at = dt.datetime(2024, 3, 5, 23)
    rows = [("closing day", None, "A", 5), ("own first of two", "i2", "A", 5), ("own second", "i3", "A", 5), ("own alone", "i5", "A", 9),
            ("own before others", "i1", "A", 4), ("own earlier", "i1", "A", 8), ("own of other supplier", "i6", "A", 5), ("none", None, "A", 12), ("unknown", None, "B", 1)]
    ncrs = spark.createDataFrame([(k, own, s, "p", "CLOSED", at, dt.datetime(2024, 3, d, 23)) for k, own, s, d in rows] + [
        ("open", None, "A", "p", "OPEN", at, at), ("no supplier", None, None, "p", "CLOSED", at, at), ("no time", None, "A", "p", "CLOSED", at, None)], NCRS)
    got = {r.ncr_id: tuple(r)[1:] for r in outcomes.ncr_recurrence(ncrs, inspections).collect()}
    none = (None, None, None, 0)
    assert got == {
        "closing day": ("i2", day(8), 3, 3), "own first of two": ("i3", day(8), 3, 2), "own second": ("i2", day(8), 3, 2), "own alone": none,
        "own before others": ("i2", day(8), 4, 3), "own earlier": ("i5", day(12), 4, 1), "own of other supplier": ("i2", day(8), 3, 3), "none": none, "unknown": none}


def test_followup_counts_every_linked_ncr(spark):
    inspections = spark.createDataFrame([("i1", "s", "A", "p", day(5), "FAIL"), ("i2", "s", None, "p", day(8), "FAIL"), ("i3", "s", "A", "p", day(8), "PASS")], INSPECTIONS)
    first = dt.datetime(2024, 3, 1)
    ncrs = spark.createDataFrame([("n1", "i1", "A", "p", "CLOSED", first, None), ("n2", "i1", "A", "p", "IN_REVIEW", dt.datetime(2024, 3, 2), None),
                                  ("n3", "i3", "A", "p", "OPEN", first, None), ("n4", None, "A", "p", "OPEN", first, None)], NCRS)
    assert sorted(map(tuple, outcomes.failure_followup(inspections, ncrs).collect())) == [
        ("i1", "s", "A", day(5), 2, 1, first), ("i2", "s", None, day(8), 0, 0, None)]


def test_machine_figures(spark):
    events = [("m1", "Preventive", 1, None), ("m1", "Breakdown", 1, "2.00"), ("m1", "Corrective", 4, None), ("m1", "Preventive", 6, "9.00"), ("m1", "Breakdown", 9, "1.01"), ("m1", "breakdown", 20, "5.00"),
              ("m2", "Breakdown", 3, None), ("m3", "Preventive", 3, "1.00"), ("m4", "Breakdown", 3, "0.01"), ("m4", "Breakdown", 3, "0.02")]
    table = spark.createDataFrame([("s", m, t, day(d), h and Decimal(h)) for m, t, d, h in events], "site string, machine_id string, event_type string, event_date date, downtime_hours decimal(6,2)")
    got = {r.machine_id: tuple(r)[2:] for r in outcomes.machine_reliability(table).collect()}
    d = Decimal
    assert got == {"m1": (3, d("4.00"), 5, d("1.51"), d("3.00")), "m2": (1, None, None, None, None), "m4": (2, d("0.00"), 0, d("0.02"), None)}
