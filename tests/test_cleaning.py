"""Cleaning rules against their plain-Python statement, over every value of the
landing tables (including the odd set of nulls, repeats and faults)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace import functions as fn
from millrace.catalog import read_table
from millrace.enums import NCR_STATUS_SYNONYMS, RESULT_SYNONYMS, SEVERITY_SYNONYMS

from . import pyref


def _values(spark, folder, table, column):
    rows = read_table(spark, folder, table).select(column).distinct().collect()
    return [r[0] for r in rows]


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_string_matches_python(spark, folder):
    values = _values(spark, folder, "inspection_rows", "supplier") + [
        "\ta ", "\x1fa\x1c", "ab cd", "None", " ", "", "a​", "\u0085x ",
    ]
    got = dict(_frame(spark, values).select("v", fn.clean_string("v", 3).alias("c")).collect())
    for v in values:
        assert got[v] == pyref.clean_string(v, 3), repr(v)


def test_normalize_date_matches_strptime(spark, folder):
    values = _values(spark, folder, "inspection_rows", "inspection_date") + [
        "1/5/2024", "13/02/2024", "03-04-2024", "03/04/2024", "2024-02-30", "1/5/24", "0000-01-01",
        "2024-001-05", " ", "", "2024-01-05 10:11:12", "2024-01-05  10:11:12", "2024-01-05\t1:2:3",
        "2024-01-05 24:00:00", "2024-01-05 10:60:00", "2024-01-05 10:00:60", "2024-02-29", "2023-02-29",
        "+12024-01-01", "2024-1-5", " 2024-01-05 ",
    ]
    r = fn.normalize_date("v")
    got = {row.v: (row.d, row.e) for row in _frame(spark, values).select("v", r["value"].alias("d"), r["error"].alias("e")).collect()}
    for v in values:
        assert got[v] == pyref.normalize_date(v), repr(v)


def test_normalize_datetime_matches_strptime(spark, folder):
    values = _values(spark, folder, "ncr_rows", "opened_at") + _values(spark, folder, "ncr_rows", "closed_at") + [
        "2024-01-05", "2024-01-05 01:02:03.5", "2024-01-05  01:02:03", "2024-01-05T01:02:03Z",
        "2024-01-05T01:02:03", "2024-01-05t01:02:03", "2024-01-05T01:02:03.250", "1/5/2024 1:2:3",
        "2024-03-10 02:30:00", "2024-01-05 01:02:03.1234567", "",
    ]
    r = fn.normalize_datetime("v")
    got = {row.v: (row.d, row.e) for row in _frame(spark, values).select("v", r["value"].alias("d"), r["error"].alias("e")).collect()}
    for v in values:
        assert got[v] == pyref.normalize_datetime(v), repr(v)


def test_normalize_decimal_matches_python(spark, folder):
    values = []
    for c in ("measurement_value", "spec_min", "spec_max"):
        values += _values(spark, folder, "inspection_rows", c)
    values += ["1,234.5", "1,5", "1e3", "abc", "NaN", "inf", "1_000", " 2 ", "-.5", "5.", "", " "]
    values = sorted(set(v for v in values if v is not None)) + [None]
    r = fn.normalize_decimal("v")
    got = {row.v: (row.d, row.e) for row in _frame(spark, values).select("v", r["value"].alias("d"), r["error"].alias("e")).collect()}
    for v in values:
        assert got[v] == pyref.normalize_decimal(v), repr(v)


def test_normalize_unit_matches_python(spark, folder):
    pairs = [
        (r[0], r[1])
        for r in read_table(spark, folder, "inspection_rows").select("measurement_value", "measurement_unit").distinct().collect()
    ] + [("2.5", "CM"), ("1.2", "kN"), ("0.995", "pct"), ("1", "%"), ("-2", "%"), ("0", "CM"), ("3", "PSI"),
         ("1000", "m"), ("", "mm"), (None, None), ("5", None), ("0.00005", "mm")]
    df = spark.createDataFrame(pairs, "v string, u string")
    r = fn.normalize_unit("v", "u")
    got = {(row.v, row.u): (row.val, row.unit, row.err)
           for row in df.select("v", "u", r["value"].alias("val"), r["unit"].alias("unit"), r["error"].alias("err")).collect()}
    for v, u in pairs:
        assert got[(v, u)] == pyref.normalize_unit(v, u), (v, u)


@pytest.mark.parametrize(
    "table, column, synonyms, label, fn_",
    [
        ("inspection_rows", "result", RESULT_SYNONYMS, "inspection result", fn.normalize_result),
        ("ncr_rows", "status", NCR_STATUS_SYNONYMS, "NCR status", fn.normalize_ncr_status),
        ("ncr_rows", "severity", SEVERITY_SYNONYMS, "NCR severity", fn.normalize_severity),
    ],
)
def test_status_maps_match_python(spark, folder, table, column, synonyms, label, fn_):
    values = _values(spark, folder, table, column) + ["ok", "in-review", "in review", "canceled", "major", "urgent", " ", ""]
    r = fn_("v")
    got = {row.v: (row.s, row.e) for row in _frame(spark, values).select("v", r["value"].alias("s"), r["error"].alias("e")).collect()}
    for v in values:
        assert got[v] == pyref.status(v, synonyms, label), repr(v)


def test_days_open_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 8, 9)), (dt.datetime(2024, 1, 1, 10), None)],
        "o timestamp_ntz, c timestamp_ntz",
    )
    got = [r[0] for r in df.select(fn.days_open("o", "c", fn.ts_lit("2024-01-31 10:00:00"))).collect()]
    assert got == [6, 30]


def test_percentages_round_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 32), (0, 5)], "p long, t long")
    up = [r[0] for r in df.select(fn.pct_half_up(F.col("p"), F.col("t"))).collect()]
    even = [r[0] for r in df.select(fn.pct_half_even(F.col("p"), F.col("t"))).collect()]
    assert up == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("3.13"), Decimal("0.00")]
    assert even == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("3.12"), Decimal("0.00")]
