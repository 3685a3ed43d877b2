"""Ages and percentages in exact integer arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from an ISO text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def days_open(opened_at: Column | str, closed_at: Column | str, as_of: Column) -> Column:
    """Whole 24-hour days from ``opened_at`` to ``closed_at`` (or ``as_of`` when NULL).

    Truncated toward zero: calendar midnights are not counted.
    """
    end = F.coalesce(col_of(closed_at), as_of)
    return F.timestamp_diff("DAY", col_of(opened_at), end).cast("long")


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact."""
    return F.call_function("div", a, b)


def _as_pct(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def pct_half_up(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half away from zero to 2 places, as decimal(10,2).

    Counts are non-negative; integer arithmetic keeps the rounding exact.
    NULL when ``total`` is 0.
    """
    p = part.cast("long")
    t = total.cast("long")
    return F.when(t != 0, _as_pct(_idiv(p * 20000 + t, t * 2)))


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, as decimal(10,2).

    ``total`` has at most 2 places, so whole hundredths keep the rounding exact. NULL when
    ``count`` is 0.
    """
    n = count.cast("long")
    mean = _as_pct(_idiv((F.abs(total) * 100).cast("long") * 2 + n, n * 2))
    return F.when(n != 0, F.when(total < 0, -mean).otherwise(mean))


def pct_half_even(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half to even to 2 places; 0 when ``total`` is 0."""
    p = part.cast("long") * 10000
    t = total.cast("long")
    safe_t = F.when(t == 0, F.lit(1).cast("long")).otherwise(t)
    q = _idiv(p, safe_t)
    r = F.pmod(p, safe_t)
    up = (r * 2 > safe_t) | ((r * 2 == safe_t) & (F.pmod(q, F.lit(2)) == 1))
    h = q + F.when(up, 1).otherwise(0)
    return F.when(t == 0, F.lit(0).cast("decimal(10,2)")).otherwise(_as_pct(h))
