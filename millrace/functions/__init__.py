"""Column expressions: every cleaning and parsing rule runs JVM-side, vectorised.

Where a rule can fail, the expression returns ``struct(value, error)`` so that
the row can be rejected with a reason instead of failing the job.
"""

from .dates import iso_date, iso_datetime, normalize_date, normalize_datetime
from .measures import date_lit, days_open, mean_half_up, pct_half_even, pct_half_up, ts_lit
from .numbers import fits, normalize_decimal, normalize_unit, plain_decimal
from .statuses import normalize_ncr_status, normalize_result, normalize_severity, status_key
from .text import (
    clean_string,
    empty_to_null,
    extract_field,
    file_stem,
    file_suffix,
    first_number,
    folder_of,
    is_blank,
    strip_ws,
)

__all__ = [
    "clean_string", "date_lit", "days_open", "empty_to_null", "extract_field", "file_stem",
    "file_suffix", "first_number", "fits", "folder_of", "is_blank", "iso_date", "iso_datetime",
    "mean_half_up", "normalize_date", "normalize_datetime", "normalize_decimal", "normalize_ncr_status",
    "normalize_result", "normalize_severity", "normalize_unit", "pct_half_even", "pct_half_up",
    "plain_decimal", "status_key", "strip_ws", "ts_lit",
]
