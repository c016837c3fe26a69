"""Strict parsing of comma-separated text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only (leading zeros allowed).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# White space removed around an item before it is read as an integer.
_EDGE_SPACE = r"^\s+|\s+$"


def fields(line: Column | str) -> Column:
    """All comma-separated fields of a line, empty ones included ('' gives [''])."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def strict_long(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null.

    Only an optional sign and ASCII digits are accepted; a value outside the
    64-bit range is null too (``try_cast`` never raises).
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def trimmed_long(text: Column) -> Column:
    """``strict_long`` of the text with surrounding white space removed."""
    return strict_long(F.regexp_replace(text, _EDGE_SPACE, ""))
