"""String cleaning and labelled-field extraction as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: the Unicode White_Space
# property plus the four separators U+001C to U+001F. As a regex class (for
# patterns) and as the explicit list of characters (for trimming).
WS = r"[\s\x1c-\x1f]"
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (tabs, newlines, U+00A0, U+001C-U+001F, ...).

    A character-set trim, not a regular expression: it runs in generated code
    at the cost of a scan from each end.
    """
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def clean_string(c: Column | str, max_length: int | None = None) -> Column:
    """Strip, turn an empty result into NULL, then keep at most ``max_length`` characters.

    The cut is not stripped again, so it may end in a space; NULL stays NULL.
    """
    s = strip_ws(c)
    s = F.when(s != "", s)
    if max_length:
        s = F.substring(s, 1, max_length)
    return s


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL; everything else is kept as written."""
    c = col_of(c)
    return F.when(c != "", c)


def file_stem(filename: Column | str) -> Column:
    """The file name without its last suffix (a leading or trailing dot is no suffix)."""
    name = col_of(filename)
    stem = F.regexp_extract(name, r"(?s)\A(.+)\.[^.]+\z", 1)
    return F.when(stem != "", stem).otherwise(name)


def folder_of(path: Column | str) -> Column:
    """The path up to, not including, its last '/'."""
    p = col_of(path)
    return F.regexp_extract(p, r"(?s)\A(.*)/[^/]*\z", 1)


def file_suffix(filename: Column | str) -> Column:
    """Lower-cased text after the last '.', or NULL without a '.'."""
    name = col_of(filename)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def extract_field(text: Column | str, pattern: str, default: str | None = None) -> Column:
    """Group 1 of the first match of ``pattern``, stripped; ``default`` when nothing matches.

    Matching ignores case and treats ``^``/``$`` as line anchors with ``\\n`` as
    the only line end, so a value is the rest of a line. A match with an empty
    value gives '' rather than the default.
    """
    t = col_of(text)
    flagged = "(?imdU)" + pattern
    found = strip_ws(F.regexp_extract(t, flagged, 1))
    return F.when(t.rlike(flagged), found).otherwise(F.lit(default))


def first_number(text: Column | str, label_pattern: str) -> Column:
    """Text of the first unsigned decimal after a label on the same line, else NULL."""
    return extract_field(text, label_pattern + r".*?(\d+\.?\d*)")
