"""Ingestion-health reports against a plain-Python count over the same rows."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from millrace import jobs
from millrace.catalog import read_table

from . import pyref


def _minus_months(d, months):
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def test_late_arrivals_match_python(spark, tiny):
    arrived = {r.file_path: r.arrived_at for r in read_table(spark, tiny, "landing_files").collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    for kind, column, parse in (("inspection", "inspection_date", pyref.normalize_date),
                                ("ncr", "opened_at", pyref.normalize_datetime),
                                ("maintenance", "event_date", pyref.normalize_date)):
        for r in read_table(spark, tiny, f"{kind}_rows").select("file_path", column).collect():
            if r.file_path not in arrived:
                continue
            at = arrived[r.file_path].date()
            c = counts[(kind, at.replace(day=1))]
            c[0] += 1
            value, _ = parse(r[column])
            if value is not None:
                event = value.date() if isinstance(value, dt.datetime) else value
                c[1] += 1
                c[2] += event < _minus_months(at, 2)
    want = []
    for (kind, month), (n, dated, late) in sorted(counts.items()):
        pct = (Decimal(late * 100) / dated).quantize(Decimal("0.01"), ROUND_HALF_UP) if dated else Decimal("0.00")
        want.append((kind, month, n, dated, late, pct))
    got = [tuple(r) for r in jobs.late_arrivals(spark, tiny).collect()]
    assert got == want


def test_written_times_do_not_move_with_the_session_zone(spark):
    from millrace.plans.questions import iso_text

    held = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' a, TIMESTAMP_NTZ '2024-03-10 02:30:00.12' b, CAST(NULL AS TIMESTAMP_NTZ) c")
        assert df.select(*[iso_text(df[c]) for c in "abc"]).first()[:] == ("2024-03-10T02:30:00", "2024-03-10T02:30:00.120000", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", held)
