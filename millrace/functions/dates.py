"""Date and timestamp parsing with a fixed list of accepted formats.

Each format is a regular expression over the stripped value whose groups are
year, month, day and optionally hour, minute, second and fraction. The first
format whose shape matches the whole value and which names a real calendar
date (and time) wins. Years have four digits and are never 0000, other fields
one or two digits, and a space in a format matches any run of white space.
Results are wall-clock values (``timestamp_ntz``), never shifted by a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, col_of, strip_ws

_Y = r"([0-9]{4})"
_N = r"([0-9]{1,2})"
_SP = rf"{WS}+"
_TIME = rf"{_N}:{_N}:{_N}"

# Date formats, in the order they are tried: yyyy-M-d, M/d/yyyy, d-M-yyyy,
# yyyy/M/d, d/M/yyyy, yyyy-M-d H:m:s (the time is checked, then dropped).
DATE_FORMATS: tuple[tuple[str, tuple[str, ...]], ...] = (
    (rf"{_Y}-{_N}-{_N}", ("y", "m", "d")),
    (rf"{_N}/{_N}/{_Y}", ("m", "d", "y")),
    (rf"{_N}-{_N}-{_Y}", ("d", "m", "y")),
    (rf"{_Y}/{_N}/{_N}", ("y", "m", "d")),
    (rf"{_N}/{_N}/{_Y}", ("d", "m", "y")),
    (rf"{_Y}-{_N}-{_N}{_SP}{_TIME}", ("y", "m", "d", "H", "M", "S")),
)

# Timestamp formats, in order: yyyy-M-d H:m:s, yyyy-M-d'T'H:m:s,
# yyyy-M-d H:m:s.f (1 to 6 fraction digits), M/d/yyyy H:m:s, yyyy-M-d.
DATETIME_FORMATS: tuple[tuple[str, tuple[str, ...]], ...] = (
    (rf"{_Y}-{_N}-{_N}{_SP}{_TIME}", ("y", "m", "d", "H", "M", "S")),
    (rf"{_Y}-{_N}-{_N}[Tt]{_TIME}", ("y", "m", "d", "H", "M", "S")),
    (rf"{_Y}-{_N}-{_N}{_SP}{_TIME}\.([0-9]{{1,6}})", ("y", "m", "d", "H", "M", "S", "f")),
    (rf"{_N}/{_N}/{_Y}{_SP}{_TIME}", ("m", "d", "y", "H", "M", "S")),
    (rf"{_Y}-{_N}-{_N}", ("y", "m", "d")),
)

# ISO forms accepted where values are loaded without cleaning.
ISO_DATE = (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", ("y", "m", "d"))
ISO_DATETIMES = (
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})",
     ("y", "m", "d", "H", "M", "S")),
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,6})",
     ("y", "m", "d", "H", "M", "S", "f")),
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", ("y", "m", "d")),
)


def _try_format(v: Column, regex: str, roles: tuple[str, ...]) -> Column:
    """Timestamp of ``v`` under one format, or NULL when shape or calendar fails."""
    full = rf"(?U)\A{regex}\z"
    part = {r: F.regexp_extract(v, full, i + 1) for i, r in enumerate(roles)}
    y = part["y"].cast("int")
    m = part["m"].cast("int")
    d = part["d"].cast("int")
    hh = part["H"].cast("int") if "H" in part else F.lit(0)
    mi = part["M"].cast("int") if "M" in part else F.lit(0)
    ss = part["S"].cast("int") if "S" in part else F.lit(0)
    sec = ss.cast("decimal(8,6)")
    if "f" in part:
        micros = F.rpad(part["f"], 6, "0").cast("int")
        sec = (ss * 1_000_000 + micros).cast("decimal(14,0)") / F.lit(1_000_000)
        sec = sec.cast("decimal(8,6)")
    ok = v.rlike(full) & (y != 0) & (ss < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, hh, mi, sec))


def parse_with_formats(c: Column | str, formats) -> Column:
    """First timestamp produced by ``formats`` for the stripped value, else NULL."""
    v = strip_ws(c)
    return F.coalesce(*[_try_format(v, rx, roles) for rx, roles in formats])


def normalize_date(c: Column | str) -> Column:
    """``struct(value date, error string)``.

    NULL or '' gives no value and no error; an unparseable value gives
    ``Unable to parse date: <stripped value>``.
    """
    raw = col_of(c)
    v = strip_ws(raw)
    ts = parse_with_formats(raw, DATE_FORMATS)
    given = raw.isNotNull() & (raw != "")
    return F.struct(
        F.to_date(ts).alias("value"),
        F.when(given & ts.isNull(), F.concat(F.lit("Unable to parse date: "), v)).alias("error"),
    )


def normalize_datetime(c: Column | str) -> Column:
    """``struct(value timestamp_ntz, error string)``; see :func:`normalize_date`."""
    raw = col_of(c)
    v = strip_ws(raw)
    ts = parse_with_formats(raw, DATETIME_FORMATS)
    given = raw.isNotNull() & (raw != "")
    return F.struct(
        ts.alias("value"),
        F.when(given & ts.isNull(), F.concat(F.lit("Unable to parse datetime: "), v)).alias("error"),
    )


def iso_date(c: Column | str) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text, else NULL (no trimming)."""
    return F.to_date(_try_format(col_of(c), *ISO_DATE))


def iso_datetime(c: Column | str) -> Column:
    """The timestamp of an exact ISO ``yyyy-MM-dd HH:mm:ss[.f]`` or ``yyyy-MM-dd`` text."""
    v = col_of(c)
    return F.coalesce(*[_try_format(v, rx, roles) for rx, roles in ISO_DATETIMES])
