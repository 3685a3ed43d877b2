"""Every rule of the store, on rows that break it and rows that just keep it."""

from pyspark.sql import functions as F

from millrace.operators.constraints import RULES, check_constraints
from millrace.operators.loaders import CSV_COLUMNS

GOOD = {
    "inspection": {"inspection_id": "I-1", "site": "S", "inspection_date": "2024-01-02", "result": "ok"},
    "ncr": {"ncr_id": "N-1", "site": "S", "severity": "low", "status": "open", "description": "d", "opened_at": "2024-01-02 03:04:05"},
    "maintenance": {"event_id": "E-1", "site": "S", "machine_id": "M", "event_date": "2024-01-02"},
}


def test_each_rule_is_judged_on_the_uncut_text(spark):
    known = spark.createDataFrame([("I-7",)], "inspection_id string")
    for kind, good in GOOD.items():
        cases = [({}, [])]
        for r in RULES[kind]:
            if r.required:
                cases += [({r.column: None}, [(r.column, "missing")]), ({r.column: " \t"}, [(r.column, "missing")])]
            if r.longest:
                cases += [({r.column: " " + "x" * r.longest + " "}, []), ({r.column: "x" * (r.longest + 1)}, [(r.column, f"longer than {r.longest}")])]
            if r.read:
                cases.append(({r.column: "nonsense"}, [(r.column, "unreadable")]))
            if r.digits:
                whole = r.digits[0] - r.digits[1]
                cases += [({r.column: "9" * whole}, []), ({r.column: "-1" + "0" * whole}, [(r.column, "out of range")])]
            if r.refers:
                cases += [({r.column: " I-7 "}, []), ({r.column: "I-8"}, [(r.column, "unknown reference")])]
        cases.append(({c: None for c in good}, [(c, "missing") for c in good]))
        columns = CSV_COLUMNS[kind]
        rows = [("/f", i, *((good | change).get(c) for c in columns)) for i, (change, _) in enumerate(cases)]
        df = spark.createDataFrame(rows, "file_path string, row_num long, " + ", ".join(f"{c} string" for c in columns))
        got = {r.row_num: r for r in check_constraints(df, kind, known).collect()}
        assert len(got) == len(cases)
        for i, (change, want) in enumerate(cases):
            assert [tuple(v) for v in got[i].violations] == want and got[i].valid == (not want), (kind, change)


def test_no_rows(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/ncr_rows.parquet").where(F.lit(False))
    assert check_constraints(rows, "ncr", spark.read.parquet(f"{tiny}/inspection_facts.parquet")).count() == 0
