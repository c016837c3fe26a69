"""Jobs over the order tables (``lineitem``, ``orders``, ``part``, ``supplier``, ``customer``).

Order lines become baskets of brands (which brands are ordered together),
keyed part sets per customer (which customers buy alike), and sparse
customer-part, part-nation and customer-part rating matrices for the
product and the factorizations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit import workspace
from minekit.functions.arrays import sorted_set
from minekit.operators import factorization as fz
from minekit.operators import itemsets as its
from minekit.operators import matrix as mx
from minekit.operators import similarity as sim
from minekit.sources.tables import load_table

# What the jobs of this module read; their stored state is void when one of these changes.
TABLES = ["customer", "lineitem", "nation", "orders", "part", "supplier"]
BRAND_SUPPORT = 1 / 64
MATRIX_FILE = "customer_part"


def _run_dir(spark: SparkSession, job: str, data_dir: str, **params) -> str:
    return workspace.job_dir(spark, job, TABLES, data=data_dir, **params)


def brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(l_orderkey, items)``: the distinct non-null brands of each order's lines."""
    lines = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = load_table(spark, data_dir, "part").select("p_partkey", "p_brand").where(F.col("p_brand").isNotNull())
    joined = lines.join(parts, lines["l_partkey"] == parts["p_partkey"])
    return joined.groupBy("l_orderkey").agg(sorted_set(F.collect_set("p_brand")).alias("items"))


def brand_itemsets(spark: SparkSession, data_dir: str, s: float = BRAND_SUPPORT, method: str = "fpgrowth") -> DataFrame:
    """``(itemset, size, support)``: brand sets in at least ``ceil(s*N)`` order baskets."""
    run = _run_dir(spark, "brand_itemsets", data_dir, s=s, method=method)
    found = its.frequent_itemsets(brand_baskets(spark, data_dir), s, method=method, state_dir=run)
    return found.select(
        F.array_join("items", ",").alias("itemset"), F.size("items").cast("int").alias("size"), "support"
    )


def _order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    orders = load_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])


def customer_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, items)``: each customer's distinct ordered part keys as text."""
    lines = _order_lines(spark, data_dir).where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull())
    return lines.groupBy(F.col("o_custkey").alias("id")).agg(
        sorted_set(F.collect_set(F.col("l_partkey").cast("string"))).alias("items")
    )


def customer_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, neighbor)``: each customer's five chosen neighbors of the fixed-family search."""
    found = sim.similar_sets(customer_part_sets(spark, data_dir), 20, 5, 5, "mod100")
    return found.select("id", F.explode("neighbors").alias("neighbor"))


def customer_part_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, v)``: customer by part, summed order quantities."""
    lines = _order_lines(spark, data_dir).where(
        F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    return lines.groupBy(F.col("o_custkey").alias("i"), F.col("l_partkey").alias("j")).agg(
        F.sum("l_quantity").cast("bigint").alias("v")
    )


def part_nation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, v)``: part by supplier nation, counting order lines."""
    lines = load_table(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey")
    supp = load_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    joined = lines.join(supp, lines["l_suppkey"] == supp["s_suppkey"]).where(
        F.col("l_partkey").isNotNull() & F.col("s_nationkey").isNotNull()
    )
    return joined.groupBy(F.col("l_partkey").alias("i"), F.col("s_nationkey").alias("j")).agg(
        F.count("*").alias("v")
    )


def customer_nation_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, v)``: customer-part matrix times part-nation matrix."""
    return mx.matmul(customer_part_matrix(spark, data_dir), part_nation_matrix(spark, data_dir), distinct=True)


def customer_part_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, v)``: 1-based customer-by-part ratings, the largest ``ceil(quantity/10)`` per cell."""
    lines = _order_lines(spark, data_dir).where(
        F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    return lines.groupBy((F.col("o_custkey") + 1).alias("i"), (F.col("l_partkey") + 1).alias("j")).agg(
        F.max(F.ceil(F.col("l_quantity") / 10)).cast("double").alias("v")
    )


def _rating_problem(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = customer_part_ratings(spark, data_dir).select(F.lit(MATRIX_FILE).alias("file"), "i", "j", "v")
    n = load_table(spark, data_dir, "customer").agg(F.count("*").alias("n_rows"))
    m = load_table(spark, data_dir, "part").agg(F.count("*").alias("n_cols"))
    shape = n.crossJoin(m).select(F.lit(MATRIX_FILE).alias("file"), "n_rows", "n_cols")
    return cells, shape


def customer_part_uv_trace(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 3) -> DataFrame:
    """``(iteration, rmse)`` of UV decomposition of the customer-part ratings."""
    cells, shape = _rating_problem(spark, data_dir)
    run = _run_dir(spark, "customer_part_uv_trace", data_dir, rank=rank, iterations=iterations)
    _, _, trace = fz.uv_decompose(cells, shape, rank, iterations, state_dir=run)
    return trace.select("iteration", "rmse")


def customer_part_als_trace(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 3) -> DataFrame:
    """``(iteration, rmse)`` of ALS (missing cells 0, all-ones start) on the customer-part ratings."""
    cells, shape = _rating_problem(spark, data_dir)
    run = _run_dir(spark, "customer_part_als_trace", data_dir, rank=rank, iterations=iterations)
    _, _, trace = fz.als(cells, shape, rank, iterations, state_dir=run)
    return trace.select("iteration", "rmse")


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, tables as views by name).

BRAND_BASKETS_SQL = """
SELECT l_orderkey, list_sort(list_distinct(list(p_brand))) AS items
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_brand IS NOT NULL
GROUP BY l_orderkey
"""

CUSTOMER_PART_SETS_SQL = """
SELECT o_custkey AS id, list_sort(list_distinct(list(CAST(l_partkey AS VARCHAR)))) AS items
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY o_custkey
"""

CUSTOMER_PART_MATRIX_SQL = """
SELECT o_custkey AS i, l_partkey AS j, CAST(sum(l_quantity) AS BIGINT) AS v
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
GROUP BY o_custkey, l_partkey
"""

PART_NATION_MATRIX_SQL = """
SELECT l_partkey AS i, s_nationkey AS j, count(*) AS v
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
WHERE l_partkey IS NOT NULL AND s_nationkey IS NOT NULL
GROUP BY l_partkey, s_nationkey
"""

CUSTOMER_NATION_PRODUCT_SQL = f"""
WITH a AS ({CUSTOMER_PART_MATRIX_SQL}), b AS ({PART_NATION_MATRIX_SQL})
SELECT a.i AS i, b.j AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM a JOIN b ON a.j = b.i
GROUP BY a.i, b.j
"""

CUSTOMER_PART_RATINGS_SQL = """
SELECT o_custkey + 1 AS i, l_partkey + 1 AS j, CAST(max(ceil(l_quantity / 10)) AS DOUBLE) AS v
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
GROUP BY o_custkey, l_partkey
"""
