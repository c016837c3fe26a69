"""Array expressions: sets, dot products and Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_set(arr: Column) -> Column:
    """Distinct elements in ascending order (strings by code point)."""
    return F.array_sort(F.array_distinct(arr))


def dot(x: Column, y: Column) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def jaccard(x: Column, y: Column) -> Column:
    """|x ∩ y| / |x ∪ y| of two arrays of distinct elements."""
    inter = F.size(F.array_intersect(x, y))
    return inter.cast("double") / (F.size(x) + F.size(y) - inter).cast("double")
