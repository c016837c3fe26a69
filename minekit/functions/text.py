"""Text formatting of output rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(item: Column) -> Column:
    """One CSV field with minimal quoting.

    A field is quoted only when it holds a comma, a double quote (doubled
    inside the quotes), CR or LF; spaces never cause quoting.
    """
    needs = item.contains(",") | item.contains('"') | item.contains("\r") | item.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(item, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(item)


def csv_row(items: Column) -> Column:
    """A CSV row of the items; a row holding only the empty item is ``""``."""
    joined = F.array_join(F.transform(items, csv_field), ",")
    lone_empty = (F.size(items) == 1) & (F.element_at(items, 1) == F.lit(""))
    return F.when(lone_empty, F.lit('""')).otherwise(joined)
