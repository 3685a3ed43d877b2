"""The quality questions and reporting views over the store, as lazy DataFrames.

Each function takes the store's tables as DataFrames plus its parameters and
returns a DataFrame; nothing is collected. A ``None`` parameter switches its
filter off, so Catalyst folds it away. ``as_of`` replaces the wall clock so
that results are reproducible.

Join notes: the document registry is joined with a plain left join and no
broadcast hint - with scanned documents it holds a row per fact, so adaptive
execution picks the strategy from runtime sizes. Top-k listings take their
rows first and join afterwards, so only the kept rows meet the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..enums import OPEN_STATUSES, RUN_STATUS, SEVERITY, STAGE, rank
from ..functions import date_lit, days_open, pct_half_even, pct_half_up, ts_lit

FAILURE_TYPES = ("Breakdown", "Corrective")


def linked(key: Column, row: Column) -> Column:
    """``key`` for a left join. In place of NULL stands a value of the row's own that no id
    has, or a shuffle would send all rows without a link to one task."""
    return F.coalesce(key, F.concat(F.lit("\0"), row.cast("string")))


def _filename(df: DataFrame, registry: DataFrame, key: str = "document_id",
              out: str = "document_filename") -> DataFrame:
    """Left join the registry's filename onto ``df`` by ``df[key] = registry.id``."""
    reg = registry.select(F.col("id").alias("_doc_id"), F.col("filename").alias(out))
    return df.join(reg, linked(df[key], df[df.columns[0]]) == reg["_doc_id"], "left").drop("_doc_id")


def _between(c: Column, lo, hi) -> Column:
    """Inclusive optional bounds on a date column; TRUE when both are None."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= date_lit(lo))
    if hi is not None:
        cond = cond & (c <= date_lit(hi))
    return cond


def _equals(**pairs) -> Column:
    cond = F.lit(True)
    for name, value in pairs.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


# ---------------------------------------------------------------- Question 1

FAILED_INSPECTION_COLUMNS = (
    "inspection_id", "site", "production_line", "supplier", "part_number", "part_description",
    "inspection_date", "result", "measurement_value", "measurement_unit", "spec_min", "spec_max",
    "notes",
)


def failed_inspections(inspections: DataFrame, registry: DataFrame, from_date=None, to_date=None,
                       site=None, supplier=None, part_number=None, line=None) -> DataFrame:
    """FAIL inspections with their document's filename, newest first."""
    rows = inspections.where(
        (F.col("result") == "FAIL")
        & _between(F.col("inspection_date"), from_date, to_date)
        & _equals(site=site, supplier=supplier, part_number=part_number, production_line=line)
    ).select(*FAILED_INSPECTION_COLUMNS, "document_id")
    return (
        _filename(rows, registry)
        .select(*FAILED_INSPECTION_COLUMNS, "document_filename")
        .orderBy(F.col("inspection_date").desc(), F.col("inspection_id").asc())
    )


def recent_failures(inspections: DataFrame, registry: DataFrame) -> DataFrame:
    """Every FAIL inspection with its filename, newest first (no time bound)."""
    rows = inspections.where(F.col("result") == "FAIL").select(
        "inspection_id", "inspection_date", "site", "supplier", "part_number", "result", "document_id"
    )
    return (
        _filename(rows, registry)
        .drop("document_id")
        .orderBy(F.col("inspection_date").desc(), F.col("inspection_id").asc())
    )


# ---------------------------------------------------------------- Question 2

def with_days_open(ncrs: DataFrame, as_of) -> DataFrame:
    return ncrs.withColumn("days_open", days_open("opened_at", "closed_at", ts_lit(as_of)))


def overdue(ncrs: DataFrame, as_of, older_than_days: int = 30) -> DataFrame:
    """Open NCRs (OPEN or IN_REVIEW) aged strictly more than ``older_than_days``.

    The status filter reaches the Parquet scan; the age is computed on read.
    """
    return with_days_open(ncrs.where(F.col("status").isin(*OPEN_STATUSES)), as_of).where(
        F.col("days_open") > older_than_days
    )


def open_ncrs(ncrs: DataFrame, registry: DataFrame, as_of, older_than_days: int = 30,
              severity: str | None = None) -> DataFrame:
    """Open NCRs older than the threshold: oldest first, most severe first on ties."""
    rows = overdue(ncrs, as_of, older_than_days).where(_equals(severity=severity))
    cols = ("ncr_id", "site", "supplier", "part_number", "part_description", "severity",
            "status", "description", "opened_at", "days_open")
    return (
        _filename(rows.select(*cols, "document_id"), registry)
        .select(*cols, "document_filename")
        .orderBy(F.col("days_open").desc(), rank("severity", SEVERITY).desc(), F.col("ncr_id").asc())
    )


def severity_breakdown(ncrs: DataFrame, as_of, older_than_days: int = 30) -> DataFrame:
    """Count of open NCRs past the threshold per severity, CRITICAL first."""
    return (
        overdue(ncrs, as_of, older_than_days)
        .groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(rank("severity", SEVERITY).desc(), F.col("severity"))
    )


def severity_share(ncrs: DataFrame, as_of, sla_days: int = 30) -> DataFrame:
    """Count and percentage of overdue NCRs per severity, CRITICAL first.

    At most four groups, so the share's window runs on a handful of rows.
    """
    counts = overdue(ncrs, as_of, sla_days).groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "severity", "count", pct_half_up(F.col("count"), total).alias("percentage")
    ).orderBy(rank("severity", SEVERITY).desc(), F.col("severity"))


def overdue_by_supplier(ncrs: DataFrame, as_of, sla_days: int = 30) -> DataFrame:
    """Number, mean and maximum age of overdue NCRs per supplier."""
    return (
        overdue(ncrs.where(F.col("supplier").isNotNull()), as_of, sla_days)
        .groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("overdue_count"),
            F.avg("days_open").cast("double").alias("avg_days_open"),
            F.max("days_open").alias("max_days_open"),
        )
        .orderBy(F.col("overdue_count").desc(), F.col("supplier").asc())
    )


NCR_COLUMNS = (
    "ncr_id", "document_id", "linked_inspection_id", "site", "supplier", "part_number",
    "part_description", "severity", "status", "description", "root_cause", "corrective_action",
    "opened_at", "reviewed_at", "closed_at", "created_at", "updated_at",
)


def overdue_ncrs(ncrs: DataFrame, inspections: DataFrame, registry: DataFrame, as_of,
                 sla_days: int = 30) -> DataFrame:
    """Open NCRs past the SLA with every NCR column, age, linked inspection and filename."""
    rows = overdue(ncrs, as_of, sla_days).select(*NCR_COLUMNS, "days_open")
    insp = inspections.select(
        F.col("inspection_id").alias("inspection_id"), F.col("inspection_date").alias("inspection_date")
    )
    found = rows.join(insp, linked(rows["linked_inspection_id"], rows["ncr_id"]) == insp["inspection_id"], "left")
    return _filename(found, registry).select(
        *NCR_COLUMNS, "days_open", "inspection_id", "inspection_date", "document_filename"
    )


# ---------------------------------------------------------------- Question 3

def _top_by_share(groups: DataFrame, limit: int) -> DataFrame:
    """Top ``limit`` categories by count; share of all groups' counts, before the limit."""
    total = groups.select(F.sum("failure_count")).scalar()
    top = groups.orderBy(
        F.col("failure_count").desc(), F.col("category").asc(), *[F.col(c).asc_nulls_last() for c in groups.columns[2:]]
    ).limit(limit)
    return top.select(
        "category", "failure_count", pct_half_up(F.col("failure_count"), total).alias("percentage")
    ).orderBy(F.col("failure_count").desc(), F.col("category").asc())


def _check_limit(limit: int, high: int) -> None:
    if not 1 <= int(limit) <= high:
        raise ValueError(f"limit must be between 1 and {high}, got {limit}")


def top_suppliers(inspections: DataFrame, from_date=None, to_date=None, limit: int = 10) -> DataFrame:
    """Suppliers with most FAIL inspections; share over all supplier failures."""
    _check_limit(limit, 100)
    fails = inspections.where(
        (F.col("result") == "FAIL") & F.col("supplier").isNotNull()
        & _between(F.col("inspection_date"), from_date, to_date)
    )
    groups = fails.groupBy(F.col("supplier").alias("category")).agg(
        F.count(F.lit(1)).alias("failure_count")
    )
    return _top_by_share(groups, limit)


def top_parts(inspections: DataFrame, from_date=None, to_date=None, limit: int = 10) -> DataFrame:
    """Part numbers (with description) with most FAIL inspections; share before the limit."""
    _check_limit(limit, 100)
    fails = inspections.where(
        (F.col("result") == "FAIL") & F.col("part_number").isNotNull()
        & _between(F.col("inspection_date"), from_date, to_date)
    )
    groups = fails.groupBy("part_number", "part_description").agg(
        F.count(F.lit(1)).alias("failure_count")
    ).select(
        F.concat(F.col("part_number"), F.lit(" - "), F.coalesce(F.col("part_description"), F.lit("")))
        .alias("category"),
        "failure_count", "part_number", "part_description",
    )
    return _top_by_share(groups, limit)


def top_machines(maintenance: DataFrame, from_date=None, to_date=None, limit: int = 10) -> DataFrame:
    """Machines with most Breakdown or Corrective events; share over the returned rows."""
    _check_limit(limit, 100)
    events = maintenance.where(
        F.col("event_type").isin(*FAILURE_TYPES) & _between(F.col("event_date"), from_date, to_date)
    )
    groups = events.groupBy("machine_id", "machine_description").agg(
        F.count_distinct("event_id").alias("failure_count")
    ).select(
        F.concat(F.col("machine_id"), F.lit(" - "), F.coalesce(F.col("machine_description"), F.lit("")))
        .alias("category"),
        "failure_count", "machine_id", "machine_description",
    )
    top = groups.orderBy(
        F.col("failure_count").desc(), F.col("category").asc(),
        F.col("machine_id").asc_nulls_last(), F.col("machine_description").asc_nulls_last(),
    ).limit(limit)
    # At most ``limit`` (<= 100) rows reach this window.
    total = F.sum("failure_count").over(Window.partitionBy())
    return top.select(
        "category", "failure_count", pct_half_even(F.col("failure_count"), total).alias("percentage")
    ).orderBy(F.col("failure_count").desc(), F.col("category").asc())


def top_failures(group_by: str, inspections: DataFrame, maintenance: DataFrame, from_date=None,
                 to_date=None, limit: int = 10) -> DataFrame:
    """Question 3 behind one call: ``group_by`` is supplier, part or machine."""
    if group_by == "supplier":
        return top_suppliers(inspections, from_date, to_date, limit)
    if group_by == "part":
        return top_parts(inspections, from_date, to_date, limit)
    if group_by == "machine":
        return top_machines(maintenance, from_date, to_date, limit)
    raise ValueError(f"group_by must be supplier, part or machine, got {group_by!r}")


def machine_failure_correlation(maintenance: DataFrame, inspections: DataFrame, from_date=None,
                                to_date=None, days: int = 7, limit: int = 10) -> DataFrame:
    """Breakdown/Corrective events per machine and the distinct FAIL inspections at the
    same site within ``days`` days of any of them.

    The band join is rewritten as an equi-join: failures are reduced to counts
    per (site, day), and each machine group's events are expanded to the set of
    distinct (site, day) they cover. Since an inspection has one site and one
    date, summing the counts over that set is the distinct count of related
    failures - with no pairs of events and inspections, and no skew from a
    busy site.
    """
    events = maintenance.where(
        F.col("event_type").isin(*FAILURE_TYPES) & _between(F.col("event_date"), from_date, to_date)
    ).select("machine_id", "machine_description", "site", "event_date", "event_id")
    keys = ["machine_id", "machine_description"]
    event_counts = events.groupBy(*keys).agg(F.count_distinct("event_id").alias("maintenance_events"))

    covered = events.select(
        *keys, "site",
        F.explode(F.sequence(F.date_sub("event_date", days), F.date_add("event_date", days))).alias("day"),
    ).distinct()
    failures = (
        inspections.where(F.col("result") == "FAIL")
        .groupBy("site", F.col("inspection_date").alias("day"))
        .agg(F.count_distinct("inspection_id").alias("n"))
    )
    related = (
        covered.join(failures, ["site", "day"], "inner")
        .groupBy(*keys).agg(F.sum("n").alias("related_failures"))
    )
    joined = event_counts.join(related, [event_counts[k].eqNullSafe(related[k]) for k in keys], "left").select(
        event_counts["machine_id"], event_counts["machine_description"], "maintenance_events",
        F.coalesce(related["related_failures"], F.lit(0)).cast("long").alias("related_failures"),
    )
    order = [
        F.col("maintenance_events").desc(), F.col("related_failures").desc(),
        F.col("machine_id").asc_nulls_last(), F.col("machine_description").asc_nulls_last(),
    ]
    return joined.orderBy(*order).limit(limit).orderBy(*order)


# ---------------------------------------------------------------- Question 4

def evidence_chain(ncrs: DataFrame, inspections: DataFrame, registry: DataFrame, as_of,
                   ncr_id: str | None = None) -> DataFrame:
    """Every NCR (or one) with its linked inspection and the document of each, flattened."""
    n = with_days_open(ncrs.where(_equals(ncr_id=ncr_id)), as_of).select(
        "ncr_id", F.col("description").alias("ncr_description"), "severity", "status", "opened_at",
        "reviewed_at", "closed_at", "days_open", "linked_inspection_id",
        F.col("document_id").alias("_ncr_doc"),
    )
    i = inspections.select(
        F.col("inspection_id"), F.col("site").alias("inspection_site"), "inspection_date", "result",
        "measurement_value", "measurement_unit", "spec_min", "spec_max",
        F.col("document_id").alias("_insp_doc"),
    )

    def doc(prefix: str) -> DataFrame:
        return registry.select(
            F.col("id").alias(f"{prefix}_id"), F.col("filename").alias(f"{prefix}_filename"),
            F.col("file_path").alias(f"{prefix}_path"), F.col("source").alias(f"{prefix}_source"),
            F.col("received_at").alias(f"{prefix}_received"),
        )

    nd, idoc = doc("ncr_document"), doc("inspection_document")
    out = (
        n.join(i, linked(n["linked_inspection_id"], n["ncr_id"]) == i["inspection_id"], "left")
        .join(nd, linked(F.col("_ncr_doc"), n["ncr_id"]) == nd["ncr_document_id"], "left")
        .join(idoc, linked(F.col("_insp_doc"), n["ncr_id"]) == idoc["inspection_document_id"], "left")
    )
    return out.select(*EVIDENCE_COLUMNS)


EVIDENCE_COLUMNS = (
    "ncr_id", "ncr_description", "severity", "status", "opened_at", "reviewed_at", "closed_at",
    "days_open", "inspection_id", "inspection_site", "inspection_date", "result",
    "measurement_value", "measurement_unit", "spec_min", "spec_max",
    "ncr_document_id", "ncr_document_filename", "ncr_document_path", "ncr_document_source",
    "ncr_document_received", "inspection_document_id", "inspection_document_filename",
    "inspection_document_path", "inspection_document_source", "inspection_document_received",
)


def evidence_nested(ncrs: DataFrame, inspections: DataFrame, registry: DataFrame, as_of,
                    ncr_id: str | None = None) -> DataFrame:
    """The evidence chain as nested records: a missing inspection or document is a
    NULL struct, never a struct of NULLs; ``related_documents`` lists the
    inspection's document."""
    flat = evidence_chain(ncrs, inspections, registry, as_of, ncr_id)
    inspection = F.when(
        F.col("inspection_id").isNotNull(),
        F.struct(
            "inspection_id", F.col("inspection_site").alias("site"), "inspection_date", "result",
            "measurement_value", "measurement_unit", "spec_min", "spec_max",
            F.col("inspection_document_filename").alias("document_filename"),
        ),
    )

    def doc(prefix: str) -> Column:
        return F.when(
            F.col(f"{prefix}_id").isNotNull(),
            F.struct(
                F.col(f"{prefix}_id").alias("document_id"), F.col(f"{prefix}_filename").alias("filename"),
                F.col(f"{prefix}_path").alias("file_path"), F.col(f"{prefix}_source").alias("source"),
                F.col(f"{prefix}_received").alias("received_at"),
            ),
        )

    related = F.when(
        F.col("inspection_document_id").isNotNull(), F.array(doc("inspection_document"))
    ).otherwise(F.array().cast("array<struct<document_id:string,filename:string,file_path:string,"
                               "source:string,received_at:timestamp_ntz>>"))
    return flat.select(
        "ncr_id", "ncr_description", "severity", "status", "opened_at", "reviewed_at", "closed_at",
        "days_open", inspection.alias("linked_inspection"), doc("ncr_document").alias("ncr_document"),
        related.alias("related_documents"),
    )


# ---------------------------------------------------------------- Question 5

RUN_COLUMNS = (
    "run_id", "document_id", "stage", "status", "error_message", "rows_attempted",
    "rows_succeeded", "rows_failed", "started_at", "finished_at",
)


def _newest() -> tuple[Column, Column]:
    return (F.col("started_at").desc(), F.col("run_id").desc())


def _newest_runs(runs: DataFrame, registry: DataFrame, cond: Column, limit: int) -> DataFrame:
    top = runs.where(cond).select(*RUN_COLUMNS).orderBy(*_newest()).limit(limit)
    return _filename(top, registry, out="filename")


def ingestion_runs(runs: DataFrame, registry: DataFrame, status=None, stage=None, from_date=None,
                   to_date=None, limit: int = 100) -> DataFrame:
    """The newest runs under optional status, stage and started-date filters."""
    _check_limit(limit, 1000)
    cond = _equals(status=status, stage=stage) & _between(F.to_date("started_at"), from_date, to_date)
    out = _newest_runs(runs, registry, cond, limit)
    return out.select(
        "run_id", "document_id", "filename", *RUN_COLUMNS[2:]
    ).orderBy(*_newest())


def failed_runs(runs: DataFrame, registry: DataFrame, limit: int = 100) -> DataFrame:
    """Newest FAILED or PARTIAL runs with filename and duration in seconds."""
    out = _newest_runs(runs, registry, F.col("status").isin("FAILED", "PARTIAL"), limit)
    duration = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)
    return out.select(
        "run_id", "document_id", "filename", *RUN_COLUMNS[2:],
        duration.cast("double").alias("duration_seconds"),
    ).orderBy(*_newest())


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when the microseconds are not zero."""
    # A cast keeps the written time; formatting would move it through the session's zone.
    text = F.translate(ts.cast("string"), " ", "T")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def recent_runs(runs: DataFrame, registry: DataFrame, limit: int = 10) -> DataFrame:
    """The newest runs of any status, times as ISO text."""
    out = _newest_runs(runs, registry, F.lit(True), limit)
    return out.select(
        "run_id", "document_id", "filename", "stage", "status", F.col("error_message").alias("error"),
        "rows_attempted", "rows_succeeded", "rows_failed",
        iso_text(F.col("started_at")).alias("started_at"), iso_text(F.col("finished_at")).alias("finished_at"),
        F.col("started_at").alias("_started"),
    ).orderBy(F.col("_started").desc(), F.col("run_id").desc()).drop("_started")


# ---------------------------------------------------------------- Question 6

def _period_start(period: str) -> Column:
    if period == "week":
        return F.to_date(F.date_trunc("week", F.col("inspection_date")))
    if period == "month":
        return F.trunc(F.col("inspection_date"), "month")
    raise ValueError(f"period must be week or month, got {period!r}")


def _period_back(as_of, period: str, n: int = 12) -> Column:
    """``as_of`` minus ``n`` weeks or months, as a timestamp."""
    t = ts_lit(as_of)
    if period == "week":
        return t - F.make_dt_interval(F.lit(7 * n))
    return t - F.make_ym_interval(F.lit(0), F.lit(n))


def failure_trends(inspections: DataFrame, period: str = "week", as_of=None, from_date=None,
                   to_date=None) -> DataFrame:
    """Failures, inspections and failure rate per Monday week or calendar month, newest first.

    Without ``from_date`` the range starts at the date of ``as_of`` minus 12
    periods. CONDITIONAL results count only in the denominator; empty periods
    are absent.
    """
    start = _period_start(period)
    if from_date is None:
        if as_of is None:
            raise ValueError("give from_date or as_of")
        lo = F.to_date(_period_back(as_of, period))
    else:
        lo = date_lit(from_date)
    cond = F.col("inspection_date") >= lo
    if to_date is not None:
        cond = cond & (F.col("inspection_date") <= date_lit(to_date))
    agg = inspections.where(cond).groupBy(start.alias("period_start")).agg(
        F.count_if(F.col("result") == "FAIL").alias("failure_count"),
        F.count(F.lit(1)).alias("inspection_count"),
    )
    return agg.select(
        "period_start", "failure_count", "inspection_count",
        pct_half_up(F.col("failure_count"), F.col("inspection_count")).alias("failure_rate"),
    ).orderBy(F.col("period_start").desc())


def trailing_trends(inspections: DataFrame, as_of, period: str = "month") -> DataFrame:
    """Failure counts and rate over the trailing 12 periods, cut at a timestamp."""
    start = _period_start(period)
    name = "week_start" if period == "week" else "month_start"
    cutoff = _period_back(as_of, period)
    agg = inspections.where(F.col("inspection_date").cast("timestamp_ntz") >= cutoff).groupBy(
        start.alias(name)
    ).agg(
        F.count_if(F.col("result") == "FAIL").alias("failure_count"),
        F.count(F.lit(1)).alias("total_inspections"),
    )
    return agg.select(
        name, "failure_count", "total_inspections",
        pct_half_up(F.col("failure_count"), F.col("total_inspections")).alias("failure_rate_pct"),
    ).orderBy(F.col(name).desc())


# ---------------------------------------------------------------- ingestion health

def stage_summary(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Runs started in the last ``days`` days per stage and status, in declaration order."""
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return (
        runs.where(F.col("started_at") >= since)
        .groupBy("stage", "status")
        .agg(F.count(F.lit(1)).alias("run_count"), F.sum("rows_failed").alias("total_rows_failed"))
        .orderBy(rank("stage", STAGE), rank("status", RUN_STATUS), "stage", "status")
    )


def document_status(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document with its distinct ``stage:status`` pairs, newest document first.

    A document has at most 25 distinct pairs, so the per-document set is
    bounded whatever the number of runs; partial aggregation runs map-side.
    """
    pairs = (
        runs.where(F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(F.collect_set(F.concat_ws(":", "stage", "status")).alias("_pairs"))
        .select("document_id", F.array_join(F.array_sort("_pairs"), ", ").alias("processing_status"))
    )
    docs = registry.select("id", "filename", "source", "received_at")
    return (
        docs.join(pairs, docs["id"] == pairs["document_id"], "left")
        .select("id", "filename", "source", "received_at", "processing_status")
        .orderBy(F.col("received_at").desc(), F.col("id").asc())
    )


def ingestion_totals(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents, runs, SUCCESS runs, and FAILED plus PARTIAL runs, as one row."""
    documents = registry.select(F.count(F.lit(1))).scalar()
    return runs.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful_runs"),
        F.count_if(F.col("status").isin("FAILED", "PARTIAL")).alias("failed_runs"),
    ).select(
        documents.cast("long").alias("total_documents"), "total_runs", "successful_runs", "failed_runs"
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table; an empty table shows 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- listings

def browse_table(table: DataFrame, where: Column | None = None, order: list[Column] | None = None) -> DataFrame:
    """A filtered, ordered listing of one table."""
    out = table.where(where) if where is not None else table
    return out.orderBy(*order) if order else out


def documented_listings(registry: DataFrame, runs: DataFrame, inspections: DataFrame,
                        ncrs: DataFrame) -> DataFrame:
    """The four listings run after a load, stacked: documents newest first, FAILED
    runs, FAIL inspections and OPEN NCRs, each as (listing, key, label, at)."""
    docs = registry.select(
        F.lit("documents").alias("listing"), F.col("id").alias("key"),
        F.col("filename").alias("label"), F.col("received_at").alias("at"),
    )
    failed = runs.where(F.col("status") == "FAILED").select(
        F.lit("failed_runs").alias("listing"), F.col("run_id").cast("string").alias("key"),
        F.concat_ws(":", "stage", "status").alias("label"), F.col("started_at").alias("at"),
    )
    fails = inspections.where(F.col("result") == "FAIL").select(
        F.lit("failed_inspections").alias("listing"), F.col("inspection_id").alias("key"),
        F.col("site").alias("label"), F.col("inspection_date").cast("timestamp_ntz").alias("at"),
    )
    opens = ncrs.where(F.col("status") == "OPEN").select(
        F.lit("open_ncrs").alias("listing"), F.col("ncr_id").alias("key"),
        F.col("severity").alias("label"), F.col("opened_at").alias("at"),
    )
    listing_rank = F.array_position(
        F.array(*[F.lit(x) for x in ("documents", "failed_runs", "failed_inspections", "open_ncrs")]),
        F.col("listing"),
    )
    return (
        docs.unionByName(failed).unionByName(fails).unionByName(opens)
        .orderBy(listing_rank, F.col("at").desc(), F.col("key"))
    )
