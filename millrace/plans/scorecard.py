"""Monthly quality figures per site, and the audit of where stored facts come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..enums import OPEN_STATUSES
from ..functions import pct_half_up
from .questions import FAILURE_TYPES


def _month(c: Column | str) -> Column:
    return F.trunc(F.to_date(c), "month")


def site_scorecard(inspections: DataFrame, ncrs: DataFrame, maintenance: DataFrame, sla_days: int = 30) -> DataFrame:
    """One row per site and month in which anything happened: inspections and failures,
    NCRs opened and closed, those open and overdue (older than ``sla_days``) when the
    month ended, machine failures and downtime.

    The two stocks are running sums: an NCR adds one in the month at whose end it first
    counts, and takes it back in the month at whose end it no longer does. No NCR is
    repeated for the months in between.
    """
    one, none = F.lit(1), F.lit(0)
    closed = F.col("closed_at").isNotNull()
    counts = closed | F.col("status").isin(*OPEN_STATUSES)
    # The first month end that lies at least so many full days after the opening.
    due = F.col("opened_at") + F.make_dt_interval(F.lit(sla_days + 1))
    due = F.add_months(_month(due - F.expr("INTERVAL '0.000001' SECOND")), 1)
    parts = (
        inspections.select("site", _month("inspection_date").alias("month"), one.alias("events"), one.alias("inspections"), (F.col("result") == "FAIL").cast("int").alias("failures")),
        ncrs.select("site", _month("opened_at").alias("month"), one.alias("events"), one.alias("ncrs_opened"), counts.cast("int").alias("open")),
        ncrs.where(closed).select("site", _month("closed_at").alias("month"), one.alias("events"), one.alias("ncrs_closed")),
        ncrs.where(closed).select("site", F.greatest(_month("closed_at"), _month("opened_at")).alias("month"), (-one).alias("open")),
        ncrs.where(counts).select("site", F.add_months(due, -1).alias("month"), one.alias("overdue")),
        ncrs.where(closed).select("site", F.greatest(_month("closed_at"), F.add_months(due, -1)).alias("month"), (-one).alias("overdue")),
        maintenance.select("site", _month("event_date").alias("month"), one.alias("events"), F.col("event_type").isin(*FAILURE_TYPES).cast("int").alias("machine_failures"), "downtime_hours"),
    )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    names = ("events", "inspections", "failures", "ncrs_opened", "ncrs_closed", "open", "overdue", "machine_failures", "downtime_hours")
    months = rows.groupBy("site", "month").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in names])
    until = Window.partitionBy("site").orderBy("month")
    return (
        months.withColumns({"ncrs_open": F.sum("open").over(until), "ncrs_overdue": F.sum("overdue").over(until)}).where("events > 0")
        .select("site", "month", "inspections", "failures", pct_half_up(F.col("failures"), F.col("inspections")).alias("failure_rate"),
                "ncrs_opened", "ncrs_closed", "ncrs_open", "ncrs_overdue", "machine_failures", F.col("downtime_hours").cast("decimal(16,2)").alias("downtime_hours"))
    )


def provenance_audit(registry: DataFrame, runs: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """One row per document that is registered or that a fact names, with its facts per kind
    and the most rows that one of its load runs stored. ``finding`` tells facts without a
    document, documents that are not registered, and facts beyond what a run accounts for.

    ``facts`` maps the names of the count columns to fact tables. All tables are counted in
    one grouping by document, facts without one as a group of their own.
    """
    rows = registry.select(F.col("id").alias("document_id"), "filename", F.lit(True).alias("registered"))
    for name, table in facts.items():
        counted = table.groupBy("document_id").agg(F.count("*").alias(name))
        rows = rows.unionByName(counted, allowMissingColumns=True)
    stored = runs.where((F.col("stage") == "PERSIST") & F.col("document_id").isNotNull())
    rows = rows.unionByName(stored.select("document_id", F.col("rows_succeeded").alias("persisted_rows")), allowMissingColumns=True)
    found = rows.groupBy("document_id").agg(
        F.max("filename").alias("filename"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in facts],
        F.max("persisted_rows").alias("persisted_rows"), F.coalesce(F.max("registered"), F.lit(False)).alias("registered"))
    total = sum((F.col(c) for c in facts), F.lit(0))
    finding = (
        F.when(F.col("document_id").isNull(), "no_document").when(~F.col("registered"), "unregistered")
        .when(total > F.coalesce("persisted_rows", F.lit(0)), "unaccounted").otherwise("ok")
    )
    return found.where(F.col("registered") | (total > 0)).select("document_id", "filename", *facts, "persisted_rows", finding.alias("finding"))
