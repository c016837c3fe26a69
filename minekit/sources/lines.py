"""Readers of the four raw line feeds.

Every feed arrives as rows ``(file, line_no, line)``: one row per text line,
``line_no`` counting from 1 within its file.  Each reader has a ``parse_*``
form that keeps every line and adds an ``error`` column (null for a valid
line), and a ``read_*`` form that returns the valid records.  The rejected
lines of a parse, selected by :func:`rejected_lines`, are what the jobs
write to their quarantine tables.

All parsing is column expressions (split, regular-expression test,
``try_cast``), so it runs in whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.functions.arrays import sorted_set
from minekit.functions.parsing import fields, strict_long, trimmed_long


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines a ``parse_*`` reader rejected, with the reason."""
    return parsed.where(F.col("error").isNotNull()).select("file", "line_no", "line", "error")


def _first_error(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all pass."""
    expr = F.lit(None).cast("string")
    for failed, message in reversed(checks):
        expr = F.when(failed, F.lit(message)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- matrices


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse coordinate text ``row,col,value`` of sparse integer matrices.

    A valid line has at least three fields, the first three each an integer
    (optional sign, ASCII digits, 64-bit range, leading zeros allowed).
    Fields after the third are ignored.  The header ``row,col,value``,
    blank lines, two-field lines and values such as `` 4.5`` are rejected.
    """
    f = fields("line")
    i, j, v = (strict_long(F.get(f, n)) for n in range(3))
    parsed = lines.select("*", i.alias("i"), j.alias("j"), v.alias("v"))
    error = _first_error(
        (F.size(f) < 3, "fewer than three fields"),
        (F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), "not an integer triple"),
    )
    return parsed.withColumn("error", error)


def read_matrix(lines: DataFrame, matrix: str | None = None) -> DataFrame:
    """Entries ``(file, line_no, i, j, v)`` of one matrix of a coordinate feed.

    ``matrix`` selects the rows whose ``matrix`` column holds that name
    (``'a'`` or ``'b'``); ``None`` reads every row.  Repeated coordinates stay
    separate entries; nothing is merged.
    """
    if matrix is not None:
        lines = lines.where(F.col("matrix") == matrix)
    return (
        parse_matrix_lines(lines)
        .where(F.col("error").isNull())
        .select("file", "line_no", "i", "j", "v")
    )


# ---------------------------------------------------------------- baskets


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Checkout lines as baskets; no line is rejected.

    ``items`` are the distinct comma-separated fields exactly as written (no
    trimming or case folding), in code-point order.  A blank line is the
    basket holding one empty item.
    """
    return lines.select("*", sorted_set(fields("line")).alias("items"), F.lit(None).cast("string").alias("error"))


def read_baskets(lines: DataFrame) -> DataFrame:
    """One basket ``(file, line_no, items)`` per checkout line."""
    return parse_basket_lines(lines).select("file", "line_no", "items")


# ---------------------------------------------------------------- watch histories


def parse_watch_lines(lines: DataFrame) -> DataFrame:
    """Parse watch-history lines ``U<id>,item,item,...``.

    ``id`` is the first field without its first character, read as an
    integer; ``items`` are the other fields as written.  A line is rejected
    when the id does not parse, when it has no item, or when an item is not
    an integer once surrounding white space is removed (``12a``, an empty
    field).  ``007`` and `` 12`` are valid and kept as written.
    """
    f = fields("line")
    parsed = lines.select(
        "*",
        strict_long(F.substring(F.get(f, 0), 2, 1 << 30)).alias("id"),
        F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(1))).alias("_rest"),
        (F.size(f) - 1).alias("_n_items"),
    )
    items = F.when(F.col("_n_items") > 0, F.col("_rest")).otherwise(F.array().cast("array<string>"))
    parsed = parsed.withColumn("items", items).drop("_rest")
    error = _first_error(
        (F.col("id").isNull(), "id is not an integer"),
        (F.col("_n_items") < 1, "no item"),
        (~F.forall("items", lambda x: trimmed_long(x).isNotNull()), "item is not an integer"),
    )
    return parsed.withColumn("error", error).drop("_n_items")


def read_item_sets(lines: DataFrame) -> DataFrame:
    """One keyed item set ``(id, items)`` per member of a watch-history feed.

    For an id with several valid lines only the last by (file, line_no)
    counts; rejected lines never count.  ``items`` are the distinct item
    texts of that line in code-point order.  ``max_by`` is a partial
    aggregate, so a member with many lines costs one row per map task.
    """
    valid = parse_watch_lines(lines).where(F.col("error").isNull())
    return valid.groupBy("id").agg(
        sorted_set(F.max_by("items", F.struct("file", "line_no"))).alias("items")
    )


# ---------------------------------------------------------------- rating exports


def parse_rating_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse exported 1-based rating triples ``i,j,v`` against their manifest.

    ``files`` is the manifest ``(file, n_rows, n_cols)``.  A valid line has
    exactly three integer fields with ``1 <= i <= n_rows`` and
    ``1 <= j <= n_cols`` of its file; every line of a file missing from the
    manifest is rejected.
    """
    f = fields("line")
    shape = files.select("file", F.col("n_rows").alias("_n_rows"), F.col("n_cols").alias("_n_cols"))
    parsed = lines.join(shape, "file", "left").select(
        *lines.columns,
        "_n_rows",
        "_n_cols",
        F.size(f).alias("_n_fields"),
        strict_long(F.get(f, 0)).alias("i"),
        strict_long(F.get(f, 1)).alias("j"),
        strict_long(F.get(f, 2)).alias("v"),
    )
    i, j = F.col("i"), F.col("j")
    error = _first_error(
        (F.col("_n_rows").isNull(), "file not in manifest"),
        (F.col("_n_fields") != 3, "not three fields"),
        (i.isNull() | j.isNull() | F.col("v").isNull(), "not an integer triple"),
        ((i < 1) | (i > F.col("_n_rows")), "row outside the shape"),
        ((j < 1) | (j > F.col("_n_cols")), "column outside the shape"),
    )
    return parsed.withColumn("error", error).drop("_n_rows", "_n_cols", "_n_fields")


def read_ratings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rating cells ``(file, i, j, v, n_lines)`` of exported matrices.

    One row per cell with a valid line: ``v`` is the value of its valid line
    with the largest ``line_no`` (a 0 stays an explicit zero), ``n_lines``
    the number of valid lines of the cell.
    """
    valid = parse_rating_lines(lines, files).where(F.col("error").isNull())
    return valid.groupBy("file", "i", "j").agg(
        F.max_by("v", "line_no").cast("double").alias("v"),
        F.count("*").alias("n_lines"),
    )
