"""Writers of the text outputs.

Each writer returns the lines it wrote, read back from storage with their
position, so a caller can check what landed on disk without holding it in
the driver.  A writer never removes an existing folder unless the caller
asks for ``mode="overwrite"``; the jobs do so only for output folders they
derive themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.functions.text import csv_row
from minekit.sources.text import read_text_lines


def write_matrix(product: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``(i, j, v)`` rows as text lines ``i,j<TAB>v``; line order is not promised.

    The write is one task per partition of ``product``; no sort.  Returns
    the written lines as ``(line)``.
    """
    lines = product.select(F.format_string("%d,%d\t%d", "i", "j", "v").alias("value"))
    lines.write.mode(mode).text(path)
    return product.sparkSession.read.text(path).select(F.col("value").alias("line"))


def _write_sorted_single_file(rows: DataFrame, key: str, path: str, line_sep: str, mode: str) -> DataFrame:
    """Write the column ``value`` of ``rows`` as one text file in the order of ``key``.

    One file in one order is written by one task.  It sorts what it
    writes, spilling to disk, so the order does not depend on where earlier partitions lie.
    """
    lines = rows.repartition(1).sortWithinPartitions(key).select("value")
    lines.write.mode(mode).option("lineSep", line_sep).text(path)
    written = read_text_lines(lines.sparkSession, path)
    return written.select(F.col("line_no").alias("position"), "line")


def write_itemsets(itemsets: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write item sets as one CSV file without counts.

    Items are sorted within a row; rows are sorted as lists of strings
    (item by item in code-point order, a prefix before its extensions).
    Fields are quoted only when needed, and the lone empty item is written
    as ``""``.  Rows end with CRLF.  Returns ``(position, line)``.
    """
    rows = itemsets.select(F.array_sort("items").alias("items"))
    return _write_sorted_single_file(rows.withColumn("value", csv_row(F.col("items"))), "items", path, "\r\n", mode)


def write_neighbors(neighbors: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``(id, neighbors)`` rows as ``U<id>:U<n1>,U<n2>`` lines in numeric id order.

    Neighbors are listed in ascending order.  Lines end with LF.  Returns
    ``(position, line)``.
    """
    text = F.concat(
        F.lit("U"),
        F.col("id").cast("string"),
        F.lit(":"),
        F.array_join(F.transform(F.array_sort("neighbors"), lambda n: F.concat(F.lit("U"), n.cast("string"))), ","),
    )
    rows = neighbors.select("id", text.alias("value"))
    return _write_sorted_single_file(rows, "id", path, "\n", mode)


def format_rmse(rmse: str = "rmse") -> F.Column:
    """An RMSE as ``printf('%5.4f')`` text."""
    return F.format_string("%5.4f", F.col(rmse))


def write_rmse_trace(trace: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write one trace text file per input file: a ``%5.4f`` RMSE line per iteration.

    ``trace`` holds ``(file, iteration, rmse)``.  The output folder is
    partitioned by the input file, each partition one text file in
    iteration order.  Returns ``(file, iteration, line)``.
    """
    rows = trace.select(
        F.col("file").alias("trace_of"),
        F.col("iteration").cast("int").alias("iteration"),
        format_rmse().alias("value"),
    )
    ordered = rows.repartition("trace_of").sortWithinPartitions("trace_of", "iteration")
    ordered.drop("iteration").write.mode(mode).partitionBy("trace_of").text(path)
    written = read_text_lines(trace.sparkSession, path, ("trace_of",))
    return written.select(
        F.col("trace_of").alias("file"), F.col("line_no").cast("int").alias("iteration"), "line"
    )
