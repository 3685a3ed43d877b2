"""Enumerations of the store, in declaration order, and their synonym maps.

Enums sort in declaration order, not alphabetically: ``rank(col, SEVERITY)``
gives the 1-based position to order by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declaration order of the six enumerations of the store.
SOURCE = ("CSV", "PDF", "API", "MANUAL")
STAGE = ("RECEIVE", "PARSE_CSV", "NORMALIZE", "VALIDATE", "PERSIST")
RUN_STATUS = ("PENDING", "RUNNING", "SUCCESS", "FAILED", "PARTIAL")
RESULT = ("PASS", "FAIL", "CONDITIONAL")
NCR_STATUS = ("OPEN", "IN_REVIEW", "CLOSED", "CANCELLED")
SEVERITY = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

OPEN_STATUSES = ("OPEN", "IN_REVIEW")
FINAL_RUN_STATUSES = ("SUCCESS", "FAILED", "PARTIAL")

# Accepted spellings of each inspection result, after stripping, upper-casing
# and turning '-' and ' ' into '_'.
RESULT_SYNONYMS = {
    "PASS": "PASS", "PASSED": "PASS", "OK": "PASS", "GOOD": "PASS",
    "FAIL": "FAIL", "FAILED": "FAIL", "REJECT": "FAIL", "REJECTED": "FAIL",
    "CONDITIONAL": "CONDITIONAL", "COND": "CONDITIONAL", "PARTIAL": "CONDITIONAL",
}

# Accepted spellings of each NCR status, formed the same way.
NCR_STATUS_SYNONYMS = {
    "OPEN": "OPEN", "OPENED": "OPEN", "NEW": "OPEN",
    "IN_REVIEW": "IN_REVIEW", "REVIEW": "IN_REVIEW", "REVIEWING": "IN_REVIEW",
    "CLOSED": "CLOSED", "CLOSE": "CLOSED", "RESOLVED": "CLOSED",
    "CANCELLED": "CANCELLED", "CANCELED": "CANCELLED", "CANCEL": "CANCELLED",
}

# Accepted spellings of each NCR severity, formed the same way.
SEVERITY_SYNONYMS = {
    "LOW": "LOW", "L": "LOW", "MINOR": "LOW",
    "MEDIUM": "MEDIUM", "MED": "MEDIUM", "M": "MEDIUM", "MODERATE": "MEDIUM",
    "HIGH": "HIGH", "H": "HIGH", "MAJOR": "HIGH",
    "CRITICAL": "CRITICAL", "CRIT": "CRITICAL", "C": "CRITICAL", "SEVERE": "CRITICAL",
}


def rank(col: Column | str, values: tuple[str, ...]) -> Column:
    """1-based declaration position of ``col`` in ``values`` (0 when absent)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(v) for v in values]), c)
