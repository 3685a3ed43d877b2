"""The store's column rules, judged on landing rows before anything is cut to fit.

The loaders shorten over-long texts and drop unknown inspection links, so that a record
still loads. This check tells what they had to give up: every rule that a row breaks,
not only the first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    clean_string,
    fits,
    normalize_date,
    normalize_datetime,
    normalize_decimal,
    normalize_ncr_status,
    normalize_result,
    normalize_severity,
    normalize_unit,
)


@dataclass(frozen=True)
class Rule:
    """What a column of the store takes. ``read`` gives a value or an error for the text."""

    column: str
    required: bool = False
    longest: int | None = None
    read: Callable[[str], Column] | None = None
    digits: tuple[int, int] | None = None
    refers: bool = False


def _measure(column: str) -> Column:
    return normalize_unit(column, "measurement_unit")


RULES = {
    "inspection": (
        Rule("inspection_id", required=True, longest=100), Rule("site", required=True, longest=100),
        Rule("production_line", longest=100), Rule("supplier", longest=200), Rule("part_number", longest=100),
        Rule("inspection_date", required=True, read=normalize_date), Rule("inspector", longest=200),
        Rule("result", required=True, read=normalize_result), Rule("measurement_value", read=_measure, digits=(10, 4)),
        Rule("measurement_unit", longest=20), Rule("spec_min", read=normalize_decimal, digits=(10, 4)),
        Rule("spec_max", read=normalize_decimal, digits=(10, 4)),
    ),
    "ncr": (
        Rule("ncr_id", required=True, longest=100), Rule("linked_inspection_id", refers=True),
        Rule("site", required=True, longest=100), Rule("supplier", longest=200), Rule("part_number", longest=100),
        Rule("severity", required=True, read=normalize_severity), Rule("status", required=True, read=normalize_ncr_status),
        Rule("description", required=True), Rule("opened_at", required=True, read=normalize_datetime),
        Rule("reviewed_at", read=normalize_datetime), Rule("closed_at", read=normalize_datetime),
    ),
    "maintenance": (
        Rule("event_id", required=True, longest=100), Rule("site", required=True, longest=100),
        Rule("machine_id", required=True, longest=100), Rule("event_type", longest=50),
        Rule("event_date", required=True, read=normalize_date), Rule("downtime_hours", read=normalize_decimal, digits=(6, 2)),
        Rule("technician", longest=200),
    ),
}


def _broken(rule: Rule) -> Column:
    """The name of what a column's text breaks, or NULL."""
    text = clean_string(rule.column)
    out = F.when(text.isNull() & F.lit(rule.required), "missing")
    if rule.longest:
        out = out.when(F.length(text) > rule.longest, f"longer than {rule.longest}")
    if rule.read:
        read = rule.read(rule.column)
        out = out.when(text.isNotNull() & read["error"].isNotNull(), "unreadable")
        if rule.digits:
            out = out.when(~fits(read["value"], *rule.digits), "out of range")
    if rule.refers:
        out = out.when(text.isNotNull() & F.col("_unknown"), "unknown reference")
    return out


def check_constraints(rows: DataFrame, kind: str, inspections: DataFrame) -> DataFrame:
    """``file_path, row_num, kind, valid`` and ``violations`` (column and rule, in the
    store's column order) of every landing row of one kind.

    Texts count without the white space around them and uncut. A link must name one of
    ``inspections``; a row without one breaks nothing.
    """
    refers = [r.column for r in RULES[kind] if r.refers]
    if refers:
        ref = clean_string(refers[0])
        unknown = (
            rows.select(ref.alias("_ref")).where("_ref IS NOT NULL").distinct()
            .join(inspections.select(F.col("inspection_id").alias("_ref")), "_ref", "left_anti").withColumn("_unknown", F.lit(True))
        )
        # Rows without a link are spread by their place: as NULLs they would all meet in one task.
        rows = rows.withColumn("_ref", F.coalesce(ref, F.concat(F.lit("\0"), "file_path", "row_num"))).join(unknown, "_ref", "left")
        rows = rows.withColumn("_unknown", F.coalesce("_unknown", F.lit(False)))
    found = F.array_compact(F.array(*[
        F.when(_broken(r).isNotNull(), F.struct(F.lit(r.column).alias("column"), _broken(r).alias("rule"))) for r in RULES[kind]]))
    return rows.select("file_path", "row_num", F.lit(kind).alias("kind"), found.alias("violations")).select(
        "file_path", "row_num", "kind", (F.size("violations") == 0).alias("valid"), "violations")
