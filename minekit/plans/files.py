"""The five mining jobs over plain text files, for inputs that are not tables yet.

Each function takes text paths (a file or a folder of files), reads them
with their line positions, runs the same operators as the table jobs and
writes the same text outputs:

* :func:`matrix_product_files`     ``row,col,value`` files of A and B -> ``i,j<TAB>v`` lines
* :func:`frequent_itemsets_file`   basket lines -> sorted CSV item sets (CRLF)
* :func:`similar_members_file`     ``U<id>,item,...`` lines -> ``U<id>:U<n1>,...`` lines
* :func:`als_file`                 ``i,j,v`` ratings of an ``n x m`` matrix -> ``%5.4f`` RMSE trace
* :func:`uv_file`                  the same for UV decomposition
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import factorization as fz
from minekit.operators import itemsets as its
from minekit.operators import matrix as mx
from minekit.operators import similarity as sim
from minekit.sources import lines as src
from minekit.sources import sinks
from minekit.sources.text import read_text_lines


def matrix_product_files(spark: SparkSession, a_path: str, b_path: str, output: str) -> DataFrame:
    """``A x B`` from two coordinate text inputs, written as ``i,j<TAB>v`` lines to ``output``."""
    a = src.read_matrix(read_text_lines(spark, a_path))
    b = src.read_matrix(read_text_lines(spark, b_path))
    return sinks.write_matrix(mx.matmul(a, b), output)


def frequent_itemsets_file(
    spark: SparkSession, path: str, s: float, output: str, method: str = "fpgrowth"
) -> DataFrame:
    """Every item set in at least ``ceil(s*N)`` baskets, written as one sorted CSV file."""
    baskets = src.read_baskets(read_text_lines(spark, path))
    return sinks.write_itemsets(its.frequent_itemsets(baskets, s, method=method), output)


def similar_members_file(spark: SparkSession, path: str, output: str, k: int = 5) -> DataFrame:
    """Banded search with 20 fixed hashes in 5 bands; each member's ``k`` nearest written as lines."""
    sets = src.read_item_sets(read_text_lines(spark, path))
    return sinks.write_neighbors(sim.similar_sets(sets, 20, 5, k, "mod100"), output)


def _rating_problem(spark: SparkSession, path: str, n_rows: int, n_cols: int) -> tuple[DataFrame, DataFrame]:
    lines = read_text_lines(spark, path).select(F.lit("ratings").alias("file"), "line_no", "line")
    shapes = spark.createDataFrame([("ratings", n_rows, n_cols)], "file string, n_rows bigint, n_cols bigint")
    return src.read_ratings(lines, shapes), shapes


def als_file(
    spark: SparkSession, path: str, n_rows: int, n_cols: int, rank: int, iterations: int, output: str
) -> DataFrame:
    """ALS of one rating matrix (missing cells 0, all-ones start); the RMSE trace is written to ``output``."""
    cells, shapes = _rating_problem(spark, path, n_rows, n_cols)
    _, _, trace = fz.als(cells, shapes, rank, iterations)
    return sinks.write_rmse_trace(trace, output)


def uv_file(
    spark: SparkSession, path: str, n_rows: int, n_cols: int, rank: int, iterations: int, output: str
) -> DataFrame:
    """UV decomposition of one rating matrix over its nonzero cells; the RMSE trace is written to ``output``."""
    cells, shapes = _rating_problem(spark, path, n_rows, n_cols)
    _, _, trace = fz.uv_decompose(cells, shapes, rank, iterations)
    return sinks.write_rmse_trace(trace, output)
