"""Loading landing rows into the fact tables, in clean or raw mode.

A load classifies every landing row in one projection (its cleaned values and
the one error that rejects it, if any), then decides which rows become new
facts:

* clean mode: a row is valid when it has no error; among valid rows whose key
  is not stored, the first by file order and row number is appended. Later
  valid duplicates and rows with stored keys succeed but add nothing.
* raw mode: a row whose key is stored, or was seen on an earlier row, is
  skipped before any check and succeeds; the others are checked as written
  (no trimming, no synonyms) and stored or rejected.

Classified rows are written once with a number each. The first row per key is
found on those numbers and the key alone, with an aggregate that combines
map-side, so a key repeated millions of times costs one partial row per task,
never one task holding the whole group; the winners' other columns are fetched
afterwards, without sorting whole records. Per-file summaries are plain
aggregates; the first errors of a file come from a row-number window whose
limit is applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..enums import NCR_STATUS, RESULT, SEVERITY
from ..functions import empty_to_null, fits, iso_date, iso_datetime, plain_decimal
from .normalize import (
    INSPECTION_REQUIRED,
    MAINTENANCE_REQUIRED,
    NCR_REQUIRED,
    link_inspections,
    missing_fields,
    normalize_inspections,
    normalize_maintenance,
    normalize_ncrs,
    row_prefix,
)
from ..session import saved

# Up to so many row numbers (8 bytes each) are left to be broadcast.
BROADCAST_ROWS = 1_000_000

# Errors the store itself raises when a value does not fit its column.
NUMERIC_OVERFLOW = "numeric field overflow"


def too_long(n: int) -> str:
    return f"value too long for type character varying({n})"


KEY = {"inspection": "inspection_id", "ncr": "ncr_id", "maintenance": "event_id"}

INSPECTION_FACT_COLUMNS = (
    "inspection_id", "site", "production_line", "supplier", "part_number", "part_description",
    "inspection_date", "inspector", "result", "measurement_value", "measurement_unit",
    "spec_min", "spec_max", "notes",
)
NCR_FACT_COLUMNS = (
    "ncr_id", "linked_inspection_id", "site", "supplier", "part_number", "part_description",
    "severity", "status", "description", "root_cause", "corrective_action", "opened_at",
    "reviewed_at", "closed_at",
)
MAINTENANCE_FACT_COLUMNS = (
    "event_id", "site", "machine_id", "machine_description", "event_type", "event_date",
    "downtime_hours", "technician", "description", "parts_replaced", "notes",
)
FACT_COLUMNS = {
    "inspection": INSPECTION_FACT_COLUMNS, "ncr": NCR_FACT_COLUMNS, "maintenance": MAINTENANCE_FACT_COLUMNS,
}
# Columns of each kind's CSV layouts (basic and detailed NCR files together).
CSV_COLUMNS = {
    "inspection": ("inspection_id", "site", "production_line", "supplier", "part_number", "part_description",
                   "inspection_date", "inspector", "result", "measurement_value", "measurement_unit",
                   "spec_min", "spec_max", "notes"),
    "ncr": ("ncr_id", "linked_inspection_id", "site", "supplier", "part_number", "part_description",
            "severity", "status", "description", "root_cause", "corrective_action", "opened_at",
            "reviewed_at", "closed_at", "title", "location", "close_out_date"),
    "maintenance": ("event_id", "site", "machine_id", "machine_description", "event_type", "event_date",
                    "downtime_hours", "technician", "description", "parts_replaced", "notes"),
}
RAW_INPUT = {
    "inspection": INSPECTION_FACT_COLUMNS,
    "ncr": NCR_FACT_COLUMNS,
    "maintenance": MAINTENANCE_FACT_COLUMNS,
}

# Carried through classification: document of the row's file and the file's order.
CARRY = ("document_id", "_order")


def with_file_order(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Add ``_order`` (how files rank: by path unless given) and ``document_id`` if absent."""
    out = rows
    if "_order" not in out.columns:
        out = out.withColumn("_order", order if order is not None else F.struct(F.col("file_path")))
    if "document_id" not in out.columns:
        out = out.withColumn("document_id", F.lit(None).cast("string"))
    return out


def _first_error(*checks: tuple[Column, Column]) -> Column:
    """The message of the first failing check; NULL when all pass."""
    out = None
    for failed, message in checks:
        out = F.when(failed, message) if out is None else out.when(failed, message)
    return out.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------- clean mode

def inspection_records(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean-mode classification of inspection rows: typed values and the row's error.
    ``keep`` names columns to carry along as they are."""
    rows = with_file_order(rows)
    missing = missing_fields(rows, INSPECTION_REQUIRED)
    n = normalize_inspections(rows.withColumn("_missing", missing), keep=(*CARRY, *keep, "_missing"))
    pre = row_prefix()
    error = _first_error(
        (F.size("_missing") > 0, F.concat(pre, F.array_join("_missing", "; "))),
        (F.col("error").isNotNull(), F.concat(pre, F.lit("Normalization failed: "), F.col("error"))),
        (~fits(F.col("measurement_value"), 10, 4), F.concat(pre, F.lit(NUMERIC_OVERFLOW))),
        (F.length("measurement_unit") > 20, F.concat(pre, F.lit(too_long(20)))),
        (~fits(F.col("spec_min"), 10, 4), F.concat(pre, F.lit(NUMERIC_OVERFLOW))),
        (~fits(F.col("spec_max"), 10, 4), F.concat(pre, F.lit(NUMERIC_OVERFLOW))),
    )
    return n.select(
        "file_path", "row_num", *CARRY, *keep, *INSPECTION_FACT_COLUMNS, error.alias("error")
    ).withColumn("kind", F.lit("inspection"))


def checked_ncrs(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned NCR rows with the error that rejects each, if any; the inspection reference
    is cleaned but not looked up. ``keep`` names columns to carry along as they are."""
    n = normalize_ncrs(rows.withColumn("_missing", missing_fields(rows, NCR_REQUIRED)), keep=(*keep, "_missing"))
    pre = row_prefix()
    error = _first_error(
        (F.size("_missing") > 0, F.concat(pre, F.array_join("_missing", "; "))),
        (F.col("error").isNotNull(), F.concat(pre, F.col("error"))),
    )
    return n.withColumn("error", error).drop("_missing")


def ncr_records(rows: DataFrame, inspections: DataFrame) -> DataFrame:
    """Clean-mode classification of NCR rows; links resolve against ``inspections``."""
    n = link_inspections(checked_ncrs(with_file_order(rows), CARRY), "linked_inspection_id", inspections)
    return n.withColumn("linked_inspection_id", F.col("linked_inspection_id_linked")).select(
        "file_path", "row_num", *CARRY, *NCR_FACT_COLUMNS, "error"
    ).withColumn("kind", F.lit("ncr"))


def maintenance_records(rows: DataFrame) -> DataFrame:
    """Clean-mode classification of maintenance rows."""
    rows = with_file_order(rows)
    missing = missing_fields(rows, MAINTENANCE_REQUIRED)
    n = normalize_maintenance(rows.withColumn("_missing", missing), keep=(*CARRY, "_missing"))
    pre = row_prefix()
    error = _first_error(
        (F.size("_missing") > 0, F.concat(pre, F.array_join("_missing", "; "))),
        (F.col("error").isNotNull(), F.concat(pre, F.col("error"))),
        (~fits(F.col("downtime_hours"), 6, 2), F.concat(pre, F.lit(NUMERIC_OVERFLOW))),
    )
    return n.select(
        "file_path", "row_num", *CARRY, *MAINTENANCE_FACT_COLUMNS, error.alias("error")
    ).withColumn("kind", F.lit("maintenance"))


def kept(records: DataFrame, label: str) -> DataFrame:
    """Classified rows written once, each with a number of its own (``_row``)."""
    return saved(records.withColumn("_row", F.monotonically_increasing_id()), label)


def first_valid_new(records: DataFrame, stored: DataFrame, kind: str) -> DataFrame:
    """Valid rows whose key is not stored: the first per key by file order and row number.

    ``records`` come from :func:`kept`. Stored keys drop out first, and neither step
    reads more than the key and the row's place.
    """
    key = KEY[kind]
    known = stored.select(F.col(key).alias("_k"))
    valid = records.where(F.col("error").isNull() & F.col(key).isNotNull()).select(key, "_order", "row_num", "_row")
    winners = saved(
        valid.join(known, valid[key] == known["_k"], "left_anti")
        .groupBy(key).agg(F.min(F.struct("_order", "row_num", "_row")).alias("_first"))
        .select(F.col("_first._row").alias("_winner")),
        "winners",
    )
    if winners.count() > BROADCAST_ROWS:
        winners = winners.hint("shuffle_hash")  # a merge join would sort the whole records
    found = records.join(winners, records["_row"] == F.col("_winner"), "left_semi")
    return found.select("file_path", "row_num", "document_id", *FACT_COLUMNS[kind])


# ---------------------------------------------------------------- raw mode

def _layout_present(rows: DataFrame, columns: tuple[str, ...], layout: DataFrame | None) -> DataFrame:
    """Add ``_has_<c>``: whether column ``c`` belongs to the row's file layout.

    With ``layout`` (file_path, header) the header decides. Without it, a
    column counts as present when any row of the file has a value for it.
    """
    if layout is not None:
        hdr = layout.select(
            F.col("file_path").alias("_lp"),
            F.split(F.coalesce(F.col("header"), F.lit("")), ",").alias("_cols"),
        )
        out = rows.join(hdr, rows["file_path"] == hdr["_lp"], "left")
        for c in columns:
            out = out.withColumn(f"_has_{c}", F.coalesce(F.array_contains("_cols", c), F.lit(True)))
        return out.drop("_lp", "_cols")
    seen = rows.groupBy(F.col("file_path").alias("_lp")).agg(
        *[F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in columns]
    )
    return rows.join(seen, rows["file_path"] == seen["_lp"], "left").drop("_lp")


def _skips(rows: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """Add ``_skip``: the key is stored or an earlier row carries it."""
    k = F.col("_key")
    firsts = rows.where(k.isNotNull()).groupBy(F.col("_key").alias("_fk")).agg(
        F.min(F.struct("_order", "row_num")).alias("_first")
    )
    known = stored.select(F.col(key).alias("_sk")).distinct()
    out = rows.join(firsts, k == firsts["_fk"], "left").join(known, k == known["_sk"], "left")
    skip = k.isNotNull() & (
        known["_sk"].isNotNull() | (F.struct("_order", "row_num") > F.col("_first"))
    )
    return out.withColumn("_skip", skip).drop("_fk", "_first", "_sk")


def _raw_prefix() -> Column:
    """Raw-mode messages number data lines from 1."""
    return F.concat(F.lit("Row "), (F.col("row_num") - 1).cast("string"), F.lit(": "))


def _longer(c: str, n: int) -> tuple[Column, Column]:
    return (F.length(c) > n, F.concat(_raw_prefix(), F.lit(f"{c}: {too_long(n)}")))


def _required(c: str) -> tuple[Column, Column]:
    return (F.col(c).isNull(), F.concat(_raw_prefix(), F.lit(f'null value in column "{c}"')))


def _number(raw: str, typed: Column, p: int, s: int) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    bad = F.col(raw).isNotNull() & ~F.col(raw).rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    over = F.col(raw).isNotNull() & ~bad & typed.isNull()
    return (
        (bad, F.concat(_raw_prefix(), F.lit(f"could not convert {raw}: "), F.col(raw))),
        (over, F.concat(_raw_prefix(), F.lit(f"{raw}: {NUMERIC_OVERFLOW}"))),
    )


def _raw_base(rows: DataFrame, kind: str, stored: DataFrame) -> DataFrame:
    rows = with_file_order(rows)
    strings = [c for c in RAW_INPUT[kind] if c in rows.columns]
    out = rows.select(
        "file_path", "row_num", *CARRY, *[c for c in rows.columns if c.startswith("_has_")],
        *[empty_to_null(c).alias(c) for c in strings],
    )
    out = out.withColumn("_key", F.col(KEY[kind]))
    return _skips(out, KEY[kind], stored)


def _raw_finish(df: DataFrame, kind: str, checks, typed: dict[str, Column]) -> DataFrame:
    """Error of each row (NULL when skipped or valid); ``typed`` replaces the
    written text of converted columns in the output."""
    missing_key = (F.col("_key").isNull(), F.concat(_raw_prefix(), F.lit(f"Missing {KEY[kind]}")))
    error = F.when(F.col("_skip"), F.lit(None).cast("string")).otherwise(_first_error(missing_key, *checks))
    return df.select(
        "file_path", "row_num", *CARRY,
        *[typed.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS[kind]], error.alias("error"),
        F.col("_skip").alias("skipped"),
    ).withColumn("kind", F.lit(kind))


def inspection_records_raw(rows: DataFrame, stored: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Raw-mode classification of inspection rows against the stored keys."""
    rows = with_file_order(rows)
    # Only a header can say that a file has no result column; rows alone can't.
    rows = rows.withColumn("_has_result", F.lit(True)) if layout is None else _layout_present(rows, ("result",), layout)
    b = _raw_base(rows, "inspection", stored)
    result = F.when(F.col("_has_result"), F.upper("result")).otherwise(F.lit("FAIL"))
    b = b.withColumn("result", result)
    date = iso_date("inspection_date")
    mv = plain_decimal("measurement_value", "decimal(10,4)")
    smin = plain_decimal("spec_min", "decimal(10,4)")
    smax = plain_decimal("spec_max", "decimal(10,4)")
    b = b.withColumn("_date", date).withColumn("_mv", mv).withColumn("_smin", smin).withColumn("_smax", smax)
    checks = [
        _required("site"),
        (F.col("_date").isNull(), F.concat(_raw_prefix(), F.lit("invalid input syntax for type date: "),
                                            F.coalesce(F.col("inspection_date"), F.lit("NULL")))),
        (~F.coalesce(F.col("result").isin(*RESULT), F.lit(False)),
         F.concat(_raw_prefix(), F.lit("invalid input value for enum inspection_result: "),
                  F.coalesce(F.col("result"), F.lit("NULL")))),
        *_number("measurement_value", F.col("_mv"), 10, 4),
        *_number("spec_min", F.col("_smin"), 10, 4),
        *_number("spec_max", F.col("_smax"), 10, 4),
        _longer("inspection_id", 100), _longer("site", 100), _longer("production_line", 100),
        _longer("supplier", 200), _longer("part_number", 100), _longer("inspector", 200),
        _longer("measurement_unit", 20),
    ]
    typed = {
        "inspection_date": F.col("_date"), "measurement_value": F.col("_mv"),
        "spec_min": F.col("_smin"), "spec_max": F.col("_smax"),
    }
    return _raw_finish(b, "inspection", checks, typed)


def ncr_records_raw(rows: DataFrame, stored: DataFrame, inspections: DataFrame,
                    layout: DataFrame | None = None) -> DataFrame:
    """Raw-mode classification of NCR rows; absent severity and status default to
    MEDIUM and OPEN, present ones must be canonical once upper-cased."""
    rows = _layout_present(with_file_order(rows), ("severity", "status"), layout)
    b = _raw_base(rows, "ncr", stored)
    b = b.withColumn("severity", F.when(F.col("_has_severity"), F.upper("severity")).otherwise(F.lit("MEDIUM")))
    b = b.withColumn("status", F.when(F.col("_has_status"), F.upper("status")).otherwise(F.lit("OPEN")))
    b = link_inspections(b, "linked_inspection_id", inspections)
    b = b.withColumn("linked_inspection_id", F.col("linked_inspection_id_linked"))
    stamps = ("opened_at", "reviewed_at", "closed_at")
    for c in stamps:
        b = b.withColumn(f"_ts_{c}", iso_datetime(F.col(c)))

    def enum(c: str, values, type_name: str) -> tuple[Column, Column]:
        return (
            ~F.coalesce(F.col(c).isin(*values), F.lit(False)),
            F.concat(_raw_prefix(), F.lit(f"invalid input value for enum {type_name}: "),
                     F.coalesce(F.col(c), F.lit("NULL"))),
        )

    checks = [
        _required("site"),
        enum("severity", SEVERITY, "ncr_severity"),
        enum("status", NCR_STATUS, "ncr_status"),
        _required("description"),
        (F.col("opened_at").isNull(), F.concat(_raw_prefix(), F.lit('null value in column "opened_at"'))),
        *[
            (F.col(c).isNotNull() & F.col(f"_ts_{c}").isNull(),
             F.concat(_raw_prefix(), F.lit("invalid input syntax for type timestamp: "), F.col(c)))
            for c in stamps
        ],
        _longer("ncr_id", 100), _longer("site", 100), _longer("supplier", 200), _longer("part_number", 100),
    ]
    return _raw_finish(b, "ncr", checks, {c: F.col(f"_ts_{c}") for c in stamps})


def maintenance_records_raw(rows: DataFrame, stored: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Raw-mode classification of maintenance rows; only downtime is converted."""
    b = _raw_base(with_file_order(rows), "maintenance", stored)
    b = b.withColumn("_date", iso_date("event_date")).withColumn(
        "_down", plain_decimal("downtime_hours", "decimal(6,2)")
    )
    checks = [
        _required("site"), _required("machine_id"),
        (F.col("_date").isNull(), F.concat(_raw_prefix(), F.lit("invalid input syntax for type date: "),
                                            F.coalesce(F.col("event_date"), F.lit("NULL")))),
        *_number("downtime_hours", F.col("_down"), 6, 2),
        _longer("event_id", 100), _longer("site", 100), _longer("machine_id", 100),
        _longer("event_type", 50), _longer("technician", 200),
    ]
    return _raw_finish(b, "maintenance", checks, {"event_date": F.col("_date"), "downtime_hours": F.col("_down")})


def raw_new(records: DataFrame, kind: str) -> DataFrame:
    """Rows a raw load stores: not skipped and without error (keys are already unique)."""
    cols = ("file_path", "row_num", "document_id", *FACT_COLUMNS[kind])
    return records.where(F.col("error").isNull() & ~F.col("skipped")).select(*cols)


def load(kind: str, mode: str, rows: DataFrame, stored: DataFrame, inspections: DataFrame,
         layout: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify the landing ``rows`` of one kind: all of them, written once, and those that
    become new facts. NCR links resolve against ``inspections``."""
    if mode == "clean":
        records = {
            "inspection": lambda: inspection_records(rows),
            "ncr": lambda: ncr_records(rows, inspections),
            "maintenance": lambda: maintenance_records(rows),
        }[kind]()
        records = kept(records, f"{kind}-records")
        return records, first_valid_new(records, stored, kind)
    records = {
        "inspection": lambda: inspection_records_raw(rows, stored, layout),
        "ncr": lambda: ncr_records_raw(rows, stored, inspections, layout),
        "maintenance": lambda: maintenance_records_raw(rows, stored, layout),
    }[kind]()
    records = kept(records, f"{kind}-records")
    return records, raw_new(records, kind)


# ---------------------------------------------------------------- summaries

def load_summary(records: DataFrame, max_errors: int = 10) -> DataFrame:
    """Per file: attempted, succeeded, failed, status and the first errors joined by '; '.

    SUCCESS when no row failed, PARTIAL when some succeeded, else FAILED.
    """
    counts = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_attempted"),
        F.count_if(F.col("error").isNotNull()).alias("rows_failed"),
    )
    w = Window.partitionBy("file_path").orderBy("row_num")
    first = (
        records.where(F.col("error").isNotNull())
        .select("file_path", "row_num", "error", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") <= max_errors)
        .groupBy(F.col("file_path").alias("_fp"))
        .agg(F.array_sort(F.collect_list(F.struct("row_num", "error"))).alias("_errs"))
        .select("_fp", F.array_join(F.transform("_errs", lambda x: x["error"]), "; ").alias("error"))
    )
    out = counts.join(first, counts["file_path"] == first["_fp"], "left").drop("_fp")
    succeeded = F.col("rows_attempted") - F.col("rows_failed")
    return out.select(
        "file_path", "rows_attempted", succeeded.alias("rows_succeeded"), "rows_failed",
        run_status(succeeded, F.col("rows_failed")).alias("status"), "error",
    )


def run_status(succeeded: Column, failed: Column) -> Column:
    return (
        F.when(failed == 0, F.lit("SUCCESS"))
        .when(succeeded > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("FAILED"))
    )


def rejects(records: DataFrame) -> DataFrame:
    """Rejected rows as data: file, kind, row number and error.

    The rows are kept by a generator over a zero- or one-element array, not
    by a filter: a filter on ``error`` would be pushed below the projection
    that computes it, copying the whole (large) error expression into the
    condition and evaluating it twice per row.
    """
    cols = ("document_id", "file_path", "kind", "row_num", "error")
    kept = F.when(F.col("error").isNotNull(), F.array(F.struct(*cols)))
    return records.select(F.inline(kept))

