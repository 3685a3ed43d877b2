"""Plain-Python statements of the cleaning rules, used to check the Spark expressions.

Written from the rules' descriptions, one value at a time, with the standard
library only (``datetime.strptime``, ``decimal.Decimal``, ``str.strip``).
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d/%m/%Y", "%Y-%m-%d %H:%M:%S"]
DATETIME_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%m/%d/%Y %H:%M:%S", "%Y-%m-%d"]


def clean_string(v, n=None):
    if v is None:
        return None
    v = v.strip()
    if v == "":
        return None
    return v[:n] if n else v


def _ascii_digits_only(v: str) -> bool:
    # strptime accepts any Unicode digit; the rules speak of ASCII digits.
    return all(not ch.isdigit() or ch in "0123456789" for ch in v)


def _strptime_any(v, formats):
    for f in formats:
        try:
            return dt.datetime.strptime(v, f)
        except ValueError:
            continue
    return None


def normalize_date(v):
    if v is None or v == "":
        return None, None
    s = v.strip()
    d = _strptime_any(s, DATE_FORMATS) if _ascii_digits_only(s) else None
    # %d also takes a space and one digit; the rules allow one or two digits only.
    if d is not None and re.search(r"(^|[-/]) \d", s):
        d = None
    if d is None:
        return None, f"Unable to parse date: {s}"
    return d.date(), None


def normalize_datetime(v):
    if v is None or v == "":
        return None, None
    s = v.strip()
    d = _strptime_any(s, DATETIME_FORMATS) if _ascii_digits_only(s) else None
    if d is not None and re.search(r"(^|[-/]) \d", s):
        d = None
    if d is None:
        return None, f"Unable to parse datetime: {s}"
    return d, None


_NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def normalize_decimal(v):
    if v is None or v == "":
        return None, None
    s = v.strip().replace(",", "")
    if not _NUM.fullmatch(s):
        return None, f"Unable to parse decimal: {s}"
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None, f"Unable to parse decimal: {s}"
    if abs(d) >= Decimal(10) ** 16:
        return None, f"Unable to parse decimal: {s}"
    return d.quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP), None


PCT = {"%", "percent", "pct"}
CONV = {
    **{u: ("mm", 10) for u in ("cm", "centimeter", "centimeters")},
    **{u: ("mm", 1000) for u in ("m", "meter", "meters")},
    **{u: ("mm", 1) for u in ("mm", "millimeter", "millimeters")},
    **{u: ("N", 1000) for u in ("kn", "kilonewton", "kilonewtons")},
    **{u: ("N", 1) for u in ("n", "newton", "newtons")},
}


def normalize_unit(value, unit):
    unit = unit if unit is not None else ""
    if value is None or value == "":
        return None, clean_string(unit), None
    num, err = normalize_decimal(value)
    if err:
        return None, clean_string(unit), err
    if num == 0:
        return None, clean_string(unit), None
    u = unit.strip().lower()
    if u in PCT:
        u = "%"
        if num <= 1:
            num = num * 100
    elif u in CONV:
        u, factor = CONV[u]
        num = num * factor
    return num.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP), clean_string(u), None


def status(v, table, label):
    if v is None or v == "":
        return None, None
    key = v.strip().upper().replace("-", "_").replace(" ", "_")
    if key in table:
        return table[key], None
    return None, f"Unknown {label}: {key}"
