"""Row validation and cleaning of landing rows into typed values.

Landing rows are strings as written in the CSV files, keyed by
``(file_path, row_num)``. Every function here is a single projection: no
shuffle, whole-stage code generation, no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    clean_string,
    is_blank,
    normalize_date,
    normalize_datetime,
    normalize_decimal,
    normalize_ncr_status,
    normalize_result,
    normalize_severity,
    normalize_unit,
)

INSPECTION_REQUIRED = ("inspection_id", "site", "inspection_date", "result")
NCR_REQUIRED = ("ncr_id", "site", "severity", "status", "description", "opened_at")
MAINTENANCE_REQUIRED = ("event_id", "site", "machine_id", "event_date")

# String columns of each record kind and their length limits (None: unlimited).
INSPECTION_STRINGS = {
    "inspection_id": 100, "site": 100, "production_line": 100, "supplier": 200,
    "part_number": 100, "part_description": None, "inspector": 200, "notes": None,
}
NCR_STRINGS = {
    "ncr_id": 100, "site": 100, "supplier": 200, "part_number": 100, "part_description": None,
    "description": None, "root_cause": None, "corrective_action": None,
}
MAINTENANCE_STRINGS = {
    "event_id": 100, "site": 100, "machine_id": 100, "machine_description": None,
    "event_type": 50, "technician": 200, "description": None, "parts_replaced": None, "notes": None,
}


def _present(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def row_prefix() -> Column:
    return F.concat(F.lit("Row "), F.col("row_num").cast("string"), F.lit(": "))


def missing_fields(df: DataFrame, fields) -> Column:
    """Array of ``Row N: Missing required field 'f'`` for each NULL or blank field, in order."""
    msgs = [
        F.when(is_blank(_present(df, f)), F.concat(row_prefix(), F.lit(f"Missing required field '{f}'")))
        for f in fields
    ]
    # Removing the NULLs with array_except keeps the order and stays in
    # generated code; the messages are distinct, so its de-duplication is moot.
    return F.array_except(F.array(*msgs), F.array(F.lit(None).cast("string")))


def validate_required(rows: DataFrame, fields=INSPECTION_REQUIRED) -> DataFrame:
    """One row per input row with the array of its missing-field messages."""
    return rows.select("file_path", "row_num", missing_fields(rows, fields).alias("errors"))


def clean_strings(df: DataFrame, limits: dict[str, int | None]) -> list[Column]:
    return [clean_string(_present(df, c), n).alias(c) for c, n in limits.items()]


def normalize_inspections(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed inspection values plus the first cleaning error.

    Errors are checked in the order date, result, measurement, spec_min,
    spec_max. A measurement is converted to canonical units and rounded to 4
    places; spec limits are parsed but not converted. No measurement means no
    unit.
    """
    date = normalize_date("inspection_date")
    result = normalize_result("result")
    unit = normalize_unit("measurement_value", "measurement_unit")
    smin = normalize_decimal("spec_min")
    smax = normalize_decimal("spec_max")
    no_measure = F.col("measurement_value").isNull() | (F.col("measurement_value") == "")
    staged = rows.select(
        "file_path", "row_num", *keep, *clean_strings(rows, INSPECTION_STRINGS),
        date.alias("_date"), result.alias("_result"), unit.alias("_unit"),
        smin.alias("_smin"), smax.alias("_smax"), no_measure.alias("_no_measure"),
    )
    return staged.select(
        "file_path", "row_num", *keep, *INSPECTION_STRINGS.keys(),
        F.col("_date.value").alias("inspection_date"),
        F.col("_result.value").alias("result"),
        F.when(~F.col("_no_measure"), F.col("_unit.value")).alias("measurement_value"),
        F.when(~F.col("_no_measure"), F.col("_unit.unit")).alias("measurement_unit"),
        F.col("_smin.value").alias("spec_min"),
        F.col("_smax.value").alias("spec_max"),
        F.coalesce(
            F.col("_date.error"), F.col("_result.error"), F.col("_unit.error"),
            F.col("_smin.error"), F.col("_smax.error"),
        ).alias("error"),
    )


def normalize_ncrs(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed NCR values plus the first error in the order severity, status,
    opened_at, reviewed_at, closed_at. The inspection reference is cleaned
    (no length limit); title, location and close_out_date are not used."""
    sev = normalize_severity("severity")
    st = normalize_ncr_status("status")
    opened = normalize_datetime(_present(rows, "opened_at"))
    reviewed = normalize_datetime(_present(rows, "reviewed_at"))
    closed = normalize_datetime(_present(rows, "closed_at"))
    staged = rows.select(
        "file_path", "row_num", *keep, *clean_strings(rows, NCR_STRINGS),
        clean_string(_present(rows, "linked_inspection_id")).alias("linked_inspection_id"),
        sev.alias("_sev"), st.alias("_st"), opened.alias("_op"), reviewed.alias("_rv"), closed.alias("_cl"),
    )
    return staged.select(
        "file_path", "row_num", *keep, *NCR_STRINGS.keys(), "linked_inspection_id",
        F.col("_sev.value").alias("severity"), F.col("_st.value").alias("status"),
        F.col("_op.value").alias("opened_at"), F.col("_rv.value").alias("reviewed_at"),
        F.col("_cl.value").alias("closed_at"),
        F.coalesce(
            F.col("_sev.error"), F.col("_st.error"), F.col("_op.error"), F.col("_rv.error"),
            F.col("_cl.error"),
        ).alias("error"),
    )


def normalize_maintenance(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed maintenance values plus the first error (event_date, then downtime).

    ``event_type`` keeps its case and inner spacing; ``parts_replaced`` stays text.
    """
    date = normalize_date("event_date")
    down = normalize_decimal("downtime_hours")
    staged = rows.select(
        "file_path", "row_num", *keep, *clean_strings(rows, MAINTENANCE_STRINGS),
        date.alias("_date"), down.alias("_down"),
    )
    return staged.select(
        "file_path", "row_num", *keep, "event_id", "site", "machine_id", "machine_description", "event_type",
        F.col("_date.value").alias("event_date"), F.col("_down.value").alias("downtime_hours"),
        "technician", "description", "parts_replaced", "notes",
        F.coalesce(F.col("_date.error"), F.col("_down.error")).alias("error"),
    )


def resolve_inspection_links(ncr_rows: DataFrame, inspections: DataFrame) -> DataFrame:
    """Each NCR row's inspection reference, kept only when it names a stored inspection.

    The cleaned reference is left-joined to the distinct inspection ids, so an
    unknown, empty or absent reference becomes NULL and no row is dropped.
    """
    refs = ncr_rows.select(
        "file_path", "row_num", clean_string(_present(ncr_rows, "linked_inspection_id")).alias("_ref")
    )
    return link_inspections(refs, "_ref", inspections).select(
        "file_path", "row_num", F.col("_ref_linked").alias("linked_inspection_id")
    )


def link_inspections(df: DataFrame, ref: str, inspections: DataFrame) -> DataFrame:
    """Add ``<ref>_linked``: ``df[ref]`` when it is an inspection id, else NULL."""
    # Rows without a link are spread by their place: as NULLs they would all meet in one task.
    own = F.coalesce(df[ref], F.concat(F.lit("\0"), df["file_path"], df["row_num"]))
    ids = inspections.select(F.col("inspection_id").alias("_known")).distinct()
    out = df.join(ids, own == ids["_known"], "left")
    return out.withColumn(f"{ref}_linked", F.col("_known")).drop("_known")
