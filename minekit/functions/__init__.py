"""Column expressions shared by the operators; all run inside the JVM."""

from minekit.functions.arrays import dot, jaccard, sorted_set
from minekit.functions.parsing import INTEGER_TEXT, fields, strict_long, trimmed_long
from minekit.functions.text import csv_field, csv_row

__all__ = [
    "INTEGER_TEXT",
    "csv_field",
    "csv_row",
    "dot",
    "fields",
    "jaccard",
    "sorted_set",
    "strict_long",
    "trimmed_long",
]
