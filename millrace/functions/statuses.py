"""Mapping of free-text spellings onto the store's enumerations."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..enums import NCR_STATUS_SYNONYMS, RESULT_SYNONYMS, SEVERITY_SYNONYMS
from .text import col_of, strip_ws


def status_key(c: Column | str) -> Column:
    """Stripped, upper-cased, with every '-' and ' ' turned into '_'."""
    return F.translate(F.upper(strip_ws(col_of(c))), "- ", "__")


def normalize_status(c: Column | str, synonyms: dict[str, str], label: str) -> Column:
    """``struct(value, error)``: NULL or '' gives neither; an unknown spelling gives
    ``Unknown <label>: <key>``."""
    raw = col_of(c)
    key = status_key(raw)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(synonyms.items())])
    value = F.try_element_at(lookup, key)
    given = raw.isNotNull() & (raw != "")
    return F.struct(
        F.when(given, value).alias("value"),
        F.when(given & value.isNull(), F.concat(F.lit(f"Unknown {label}: "), key)).alias("error"),
    )


def normalize_result(c: Column | str) -> Column:
    return normalize_status(c, RESULT_SYNONYMS, "inspection result")


def normalize_ncr_status(c: Column | str) -> Column:
    return normalize_status(c, NCR_STATUS_SYNONYMS, "NCR status")


def normalize_severity(c: Column | str) -> Column:
    return normalize_status(c, SEVERITY_SYNONYMS, "NCR severity")
