"""Each query that has a SQL statement against that statement run by DuckDB on the
same tables, row for row, and in order where the statement fixes one."""

import decimal
import glob
import os

import duckdb
import pytest

from millrace import jobs
from millrace import statements


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module", params=["sf001", "odd"])
def views(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("name", statements.names())
def test_job_matches_sql(spark, views, name):
    folder, con = views
    expected = [tuple(_norm(x) for x in r) for r in con.execute(statements.load(name)).fetchall()]
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
    if "ORDER BY" not in statements.load(name).rsplit(")", 1)[-1]:
        # The statement fixes no order, so neither does the comparison.
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert got == expected


def test_top_failures_rejects_unknown_group(spark, sf001):
    from millrace.catalog import read_table
    from millrace.plans import questions as q

    ins = read_table(spark, sf001, "inspection_facts")
    with pytest.raises(ValueError):
        q.top_failures("line", ins, ins)
    with pytest.raises(ValueError):
        q.top_suppliers(ins, limit=0)


def test_band_join_plan_has_no_nested_loop(spark, sf001):
    plan = jobs.machine_failure_correlation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = jobs.failed_inspections(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(result), EqualTo(result,FAIL)]" in plan
