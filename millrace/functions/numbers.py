"""Exact decimal parsing, unit conversion and column-range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_string, col_of, strip_ws

# An optional sign, digits with at most one '.', and an optional exponent.
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PARSED = "decimal(28,12)"

# Unit spellings and how they convert: (spellings, canonical unit, factor).
# Ratios are handled apart: '%', 'percent', 'pct' become '%', times 100 when
# the value is at most 1.
PERCENT_UNITS = ("%", "percent", "pct")
UNIT_CONVERSIONS = (
    (("cm", "centimeter", "centimeters"), "mm", 10),
    (("m", "meter", "meters"), "mm", 1000),
    (("mm", "millimeter", "millimeters"), "mm", 1),
    (("kn", "kilonewton", "kilonewtons"), "N", 1000),
    (("n", "newton", "newtons"), "N", 1),
)


def normalize_decimal(c: Column | str) -> Column:
    """``struct(value decimal(28,12), error string)``.

    The value is stripped and every ',' deleted, so '1,234.5' is 1234.5 and
    '1,5' is 15. NULL or '' gives no value and no error.
    """
    raw = col_of(c)
    v = F.replace(strip_ws(raw), F.lit(","), F.lit(""))
    parsed = F.when(v.rlike(_DECIMAL), v.try_cast(PARSED))
    given = raw.isNotNull() & (raw != "")
    return F.struct(
        parsed.alias("value"),
        F.when(given & parsed.isNull(), F.concat(F.lit("Unable to parse decimal: "), v)).alias("error"),
    )


def plain_decimal(c: Column | str, type_name: str) -> Column:
    """A number written plainly (no separators, no padding) cast to ``type_name``, else NULL."""
    v = col_of(c)
    return F.when(v.rlike(_DECIMAL), v.try_cast(PARSED).try_cast(type_name))


def fits(value: Column, precision: int, scale: int) -> Column:
    """True when ``value`` rounded to ``scale`` places fits ``decimal(precision, scale)``."""
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return value.isNull() | (F.abs(F.round(value, scale)) < limit)


def normalize_unit(value: Column | str, unit: Column | str) -> Column:
    """``struct(value decimal(28,4), unit string, error string)``.

    Lengths become mm, forces N and ratios percent; the value is then rounded
    half away from zero to 4 places. An empty value or a zero leaves the unit
    as given. The output unit is cleaned (stripped, '' to NULL).
    """
    raw_value = col_of(value)
    raw_unit = F.coalesce(col_of(unit), F.lit(""))
    parsed = normalize_decimal(raw_value)
    num = parsed["value"]
    u = F.lower(strip_ws(raw_unit))

    converted_value = F.when(u.isin(*PERCENT_UNITS) & (num <= 1), num * 100)
    converted_unit = F.when(u.isin(*PERCENT_UNITS), F.lit("%"))
    for spellings, canonical, factor in UNIT_CONVERSIONS:
        converted_value = converted_value.when(u.isin(*spellings), num * factor)
        converted_unit = converted_unit.when(u.isin(*spellings), F.lit(canonical))
    converted_value = converted_value.otherwise(num)
    converted_unit = converted_unit.otherwise(u)

    empty = raw_value.isNull() | (raw_value == "")
    zero = num == 0
    keep_unit = empty | parsed["error"].isNotNull() | zero
    out_value = F.when(~keep_unit, F.round(converted_value, 4).cast("decimal(28,4)"))
    out_unit = F.when(keep_unit, raw_unit).otherwise(converted_unit)
    return F.struct(
        out_value.alias("value"),
        clean_string(out_unit).alias("unit"),
        parsed["error"].alias("error"),
    )
