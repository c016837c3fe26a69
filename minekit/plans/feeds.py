"""Jobs over the raw line feeds.

The feeds are tables of text lines ``(file, line_no, line)``:

* ``matrix_lines``  coordinate text ``row,col,value`` of two sparse integer
  matrices (column ``matrix`` = ``'a'`` or ``'b'``);
* ``basket_lines``  rental checkouts, one comma-separated basket per line;
* ``watch_lines``   watch histories ``U<member_id>,film,film,...``;
* ``rating_lines``  exported rating matrices ``i,j,v``, with their declared
  shapes in the manifest ``rating_files``.

Each job reads its lines, quarantines the lines its reader rejects, runs
the operators and writes its outputs below the session's checkpoint
folder (``<checkpoint>/minekit/<job>/<run key>``); a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minekit import workspace
from minekit.functions.parsing import trimmed_long
from minekit.operators import factorization as fz
from minekit.operators import itemsets as its
from minekit.operators import matrix as mx
from minekit.operators import similarity as sim
from minekit.sources import lines as src
from minekit.sources import sinks
from minekit.sources.tables import load_table

# What the jobs of this module read; their stored state is void when one of these changes.
TABLES = ["matrix_lines", "basket_lines", "watch_lines", "rating_lines", "rating_files", "films"]
BASKET_SUPPORT = 1 / 256
WATCH_SUPPORT = 1 / 64


def _run_dir(spark: SparkSession, job: str, data_dir: str, **params) -> str:
    return workspace.job_dir(spark, job, TABLES, data=data_dir, **params)


def _quarantine(parsed: DataFrame, path: str, **extra) -> None:
    rejected = src.rejected_lines(parsed)
    for name, value in extra.items():
        rejected = rejected.withColumn(name, F.lit(value))
    rejected.write.mode("overwrite").parquet(path)


# ============================================================================
# Sparse matrix product


def _matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "matrix_lines")


def matrix_entries(spark: SparkSession, data_dir: str, matrix: str = "a") -> DataFrame:
    """Valid entries ``(file, line_no, i, j, v)`` of one matrix; invalid lines quarantined."""
    lines = _matrix_lines(spark, data_dir).where(F.col("matrix") == matrix)
    parsed = src.parse_matrix_lines(lines)
    _quarantine(parsed, f"{_run_dir(spark, 'read_matrix', data_dir, matrix=matrix)}/quarantine")
    return src.read_matrix(lines)


def matrix_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase one: every pair of an A entry and a B entry on the shared index, with both source lines."""
    lines = _matrix_lines(spark, data_dir)
    a, b = src.read_matrix(lines, "a"), src.read_matrix(lines, "b")
    pp = mx.partial_products(a, b, keep=("file", "line_no"))
    return pp.select("a_file", "a_line_no", "b_file", "b_line_no", "i", "k", "j", "v")


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase two as a table operator: ``(i, j, v)`` = sum of partial products per cell."""
    lines = _matrix_lines(spark, data_dir)
    return mx.matmul(src.read_matrix(lines, "a"), src.read_matrix(lines, "b"))


def matrix_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end product A*B from coordinate text, written as ``i,j<TAB>v`` lines.

    Rejected lines of both matrices go to ``quarantine``; the product is
    stored once as Parquet, written as text to ``output`` (replaced on a
    rerun) and returned from the stored table.
    """
    run = _run_dir(spark, "matrix_product_job", data_dir)
    lines = _matrix_lines(spark, data_dir)
    sides = [src.rejected_lines(src.parse_matrix_lines(lines.where(F.col("matrix") == m))).withColumn("matrix", F.lit(m)) for m in ("a", "b")]
    sides[0].union(sides[1]).write.mode("overwrite").parquet(f"{run}/quarantine")
    product = mx.matmul(src.read_matrix(lines, "a"), src.read_matrix(lines, "b"))
    stored = workspace.write_table(product, f"{run}/product")
    sinks.write_matrix(stored, f"{run}/output", mode="overwrite")
    return stored


def matrix_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines ``i,j<TAB>v`` the matrix product job wrote, read back."""
    run = _run_dir(spark, "matrix_product_job", data_dir)
    matrix_product_job(spark, data_dir)
    return spark.read.text(f"{run}/output").select(F.col("value").alias("line"))


# ============================================================================
# Frequent itemsets over checkouts


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_baskets(load_table(spark, data_dir, "basket_lines"))


def checkout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket ``(file, line_no, items)`` per checkout line, items exactly as written."""
    return _baskets(spark, data_dir)


def frequent_checkout_items(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT) -> DataFrame:
    """``(item, support)`` for items in at least ``ceil(s*N)`` baskets."""
    return its.frequent_items(_baskets(spark, data_dir), s)


def _frequent(spark: SparkSession, data_dir: str, s: float) -> DataFrame:
    """The stored result of the frequent itemsets job (computed once per run key)."""
    return frequent_itemsets_job(spark, data_dir, s=s)


def checkout_candidates(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, k: int = 2) -> DataFrame:
    """Apriori candidates of size ``k``: unions of two frequent ``(k-1)``-sets with ``k`` items."""
    frequent = _frequent(spark, data_dir, s).where(F.size("items") == k - 1)
    return its.candidate_itemsets(frequent, k)


def checkout_candidate_support(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, k: int = 2
) -> DataFrame:
    """``(items, support)`` of the size-``k`` candidates; no threshold."""
    return its.count_support(_baskets(spark, data_dir), checkout_candidates(spark, data_dir, s, k))


def checkout_candidates_passing(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, k: int = 2
) -> DataFrame:
    """The counted size-``k`` candidates whose support reaches ``ceil(s*N)``."""
    n = _baskets(spark, data_dir).count()
    return its.filter_by_support(checkout_candidate_support(spark, data_dir, s, k), s, n)


def checkout_apriori(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT) -> DataFrame:
    """Level-wise Apriori: ``(items, size, support)``, each level persisted for resumption."""
    run = _run_dir(spark, "apriori", data_dir, s=s)
    return its.apriori(_baskets(spark, data_dir), s, state_dir=f"{run}/levels")


def checkout_son_candidates(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT) -> DataFrame:
    """SON's first pass with one chunk per source file: locally frequent sets."""
    run = _run_dir(spark, "son_candidates", data_dir, s=s)
    return its.son_candidates(_baskets(spark, data_dir), s, "file", state_dir=f"{run}/levels")


def checkout_itemsets(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, method: str = "son"
) -> DataFrame:
    """Exact frequent sets ``(items, support)`` by ``'son'`` or ``'fpgrowth'``."""
    run = _run_dir(spark, "frequent_itemsets", data_dir, s=s, method=method)
    return its.frequent_itemsets(_baskets(spark, data_dir), s, method=method, state_dir=run)


def frequent_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, method: str = "fpgrowth"
) -> DataFrame:
    """End-to-end mining of checkouts: every set in at least ``ceil(s*N)`` baskets.

    The sets are stored as Parquet and written as one sorted CSV file
    (CRLF, minimal quoting, no counts) to ``output``; returns
    ``(items, support)`` from the stored table.
    """
    run = _run_dir(spark, "frequent_itemsets_job", data_dir, s=s, method=method)
    if not workspace.is_complete(spark, f"{run}/itemsets"):
        found = its.frequent_itemsets(_baskets(spark, data_dir), s, method=method, state_dir=f"{run}/work")
        workspace.write_table(found, f"{run}/itemsets")
    if not workspace.is_complete(spark, f"{run}/output"):
        sinks.write_itemsets(spark.read.parquet(f"{run}/itemsets"), f"{run}/output", mode="overwrite")
    return spark.read.parquet(f"{run}/itemsets")


def itemset_csv_lines(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT) -> DataFrame:
    """``(position, line)`` of the CSV file written by the frequent itemsets job."""
    run = _run_dir(spark, "frequent_itemsets_job", data_dir, s=s, method="fpgrowth")
    frequent_itemsets_job(spark, data_dir, s=s)
    from minekit.sources.text import read_text_lines

    return read_text_lines(spark, f"{run}/output").select(F.col("line_no").alias("position"), "line")


def checkout_rules(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, min_confidence: float = 0.5
) -> DataFrame:
    """Association rules ``X -> Y`` among rented items with support, confidence and lift."""
    n = _baskets(spark, data_dir).count()
    return its.association_rules(_frequent(spark, data_dir, s), n, min_confidence)


def checkout_suggestions(
    spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT, min_confidence: float = 0.5
) -> DataFrame:
    """What to offer next at checkout: ``(file, line_no, item, confidence, n_rules)`` by the mined rules."""
    return its.suggest_items(_baskets(spark, data_dir), checkout_rules(spark, data_dir, s, min_confidence))


def checkout_itemset_sizes(spark: SparkSession, data_dir: str, s: float = BASKET_SUPPORT) -> DataFrame:
    """``(size, n_sets, max_support)`` of the frequent checkout sets."""
    return its.itemset_size_summary(_frequent(spark, data_dir, s))


# ============================================================================
# Similar members over watch histories


def _watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_item_sets(load_table(spark, data_dir, "watch_lines"))


def watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed set ``(id, items)`` per member (last valid line); rejected lines quarantined."""
    lines = load_table(spark, data_dir, "watch_lines")
    _quarantine(src.parse_watch_lines(lines), f"{_run_dir(spark, 'read_item_sets', data_dir)}/quarantine")
    return src.read_item_sets(lines)


def watch_itemsets(spark: SparkSession, data_dir: str, s: float = WATCH_SUPPORT) -> DataFrame:
    """Films watched together: frequent sets over members' watch sets as baskets."""
    run = _run_dir(spark, "watch_set_itemsets", data_dir, s=s)
    return its.frequent_itemsets(_watch_sets(spark, data_dir), s, method="fpgrowth", state_dir=run)


def watch_rules(
    spark: SparkSession, data_dir: str, s: float = WATCH_SUPPORT, min_confidence: float = 0.5
) -> DataFrame:
    """Association rules between films that the same members watched."""
    return its.association_rules(watch_itemsets(spark, data_dir, s), _watch_sets(spark, data_dir).count(), min_confidence)


def watch_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, signature)`` under the fixed family of 20 hashes modulo 100."""
    return sim.minhash_signatures(_watch_sets(spark, data_dir), 20, "mod100")


def watch_band_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, band, bucket)``: 5 bands of 4 signature values."""
    return sim.band_buckets(watch_signatures(spark, data_dir), 5, 20)


def watch_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member pairs ``(a, b)`` sharing a bucket in some band."""
    return sim.candidate_pairs(watch_band_buckets(spark, data_dir))


def watch_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(a, b, jaccard)`` for every candidate pair, over item texts."""
    return sim.scored_candidates(_watch_sets(spark, data_dir), 20, 5, "mod100")


def watch_top_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``(id, neighbor, jaccard, rank)``: each member's ``k`` best candidates."""
    return sim.top_k_neighbors(sim.scored_candidates(_watch_sets(spark, data_dir), 20, 5, "mod100", k=k), k)


def watch_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, neighbors)`` of the fixed-family banded search, neighbors ascending."""
    return sim.similar_sets(_watch_sets(spark, data_dir), 20, 5, 5, "mod100")


def similar_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end similar-member search over watch histories.

    Rejected lines go to ``quarantine``; the neighbor table is stored and
    written as ``U<id>:U<n1>,...`` lines in numeric id order to ``output``.
    """
    run = _run_dir(spark, "similar_members_job", data_dir)
    if not workspace.is_complete(spark, f"{run}/neighbors"):
        lines = load_table(spark, data_dir, "watch_lines")
        _quarantine(src.parse_watch_lines(lines), f"{run}/quarantine")
        found = sim.similar_sets(src.read_item_sets(lines), 20, 5, 5, "mod100")
        workspace.write_table(found, f"{run}/neighbors")
    if not workspace.is_complete(spark, f"{run}/output"):
        sinks.write_neighbors(spark.read.parquet(f"{run}/neighbors"), f"{run}/output", mode="overwrite")
    return spark.read.parquet(f"{run}/neighbors")


def neighbor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, line)`` of the neighbor file written by the similar-member job."""
    from minekit.sources.text import read_text_lines

    run = _run_dir(spark, "similar_members_job", data_dir)
    similar_members_job(spark, data_dir)
    return read_text_lines(spark, f"{run}/output").select(F.col("line_no").alias("position"), "line")


def near_duplicate_members(spark: SparkSession, data_dir: str, min_jaccard: float = 0.9) -> DataFrame:
    """Members whose watch sets are near copies of another member's, the sign of a shared household."""
    return sim.near_copies(_watch_sets(spark, data_dir), min_jaccard)


def films_from_similar_members(spark: SparkSession, data_dir: str, k: int = 5, n: int = 10) -> DataFrame:
    """``(member_id, film_id, rank, votes)``: films that a member's ``k`` most similar members watched and it did not.

    Films are ordered by how many of these members have them (``votes``), then by
    the most similar of them, then by id; items that are no film are ignored.
    """
    films = load_table(spark, data_dir, "films").select("film_id")
    items = _watch_sets(spark, data_dir).select("id", F.explode("items").alias("_item"))
    watched = items.select("id", trimmed_long(F.col("_item")).alias("film_id")).distinct().join(films, "film_id", "left_semi")
    near = watch_top_neighbors(spark, data_dir, k).where("jaccard > 0").select("id", "neighbor", "jaccard")
    offered = near.join(watched.select(F.col("id").alias("neighbor"), "film_id"), "neighbor").join(watched, ["id", "film_id"], "left_anti")
    votes = offered.groupBy("id", "film_id").agg(F.count("*").alias("votes"), F.max("jaccard").alias("_nearest"))
    order = Window.partitionBy("id").orderBy(F.desc("votes"), F.desc("_nearest"), "film_id")
    ranked = votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.col("id").alias("member_id"), "film_id", F.col("rank").cast("int").alias("rank"), "votes")


def watch_exact_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact all-pairs nearest members by Jaccard (> 0), top ``k`` each."""
    return sim.exact_neighbors(_watch_sets(spark, data_dir), k)


def watch_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: how many of its exact five nearest the banded search also returns."""
    exact = watch_exact_neighbors(spark, data_dir)
    found = similar_members_job(spark, data_dir).select("id", F.explode("neighbors").alias("neighbor"))
    hit = exact.join(found.withColumn("_hit", F.lit(1)), ["id", "neighbor"], "left")
    out = hit.groupBy("id").agg(F.count("*").cast("int").alias("n_exact"), F.count("_hit").cast("int").alias("found"))
    return out.withColumn("recall", F.col("found").cast("double") / F.col("n_exact").cast("double"))


def watch_minhash_estimates(spark: SparkSession, data_dir: str, num_hashes: int = 128, seed: int = 7) -> DataFrame:
    """``(a, b, jaccard, estimate)`` for candidate pairs, estimated from 128 seeded hashes."""
    return sim.minhash_estimates(None, _watch_sets(spark, data_dir), num_hashes, seed)


def watch_seeded_pairs(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Candidate pairs ``(a, b, jaccard)`` of banded search with 20 seeded 64-bit hashes."""
    return sim.scored_candidates(_watch_sets(spark, data_dir), 20, 5, "seeded", seed)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with similar audiences: banded search over each film's set of members.

    The watch sets are transposed into postings ``(film, member)`` (film =
    the item's integer value, so ``007`` is film 7) and searched without
    collecting any film's audience into one row.  Most films are candidates of
    each other, so shared members are counted once for all pairs.
    """
    sets = _watch_sets(spark, data_dir)
    postings = sets.select(F.explode("items").alias("_item"), "id").select(
        trimmed_long(F.col("_item")).alias("film"), F.col("id").cast("string").alias("item")
    )
    found = sim.similar_sets_from_postings(postings.select(F.col("film").alias("id"), "item"), 20, 5, 5, "mod100", count_by="item")
    return found.select(F.col("id").alias("film_id"), "neighbors")


def watch_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(band, bucket, n_ids, n_pairs)``: the skew of the banded search."""
    return sim.bucket_sizes(watch_band_buckets(spark, data_dir))


# ============================================================================
# Factorization of exported rating matrices


def _rating_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = load_table(spark, data_dir, "rating_files")
    cells = src.read_ratings(load_table(spark, data_dir, "rating_lines"), files)
    return cells, files.select("file", "n_rows", "n_cols")


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, i, j, v, n_lines)``: last valid line per cell; rejected lines quarantined."""
    files = load_table(spark, data_dir, "rating_files")
    lines = load_table(spark, data_dir, "rating_lines")
    _quarantine(src.parse_rating_lines(lines, files), f"{_run_dir(spark, 'read_ratings', data_dir)}/quarantine")
    return src.read_ratings(lines, files)


def rating_initial_factors(spark: SparkSession, data_dir: str, rank: int = 2) -> DataFrame:
    """``(file, side, id, features)``: all-ones factors over every declared row and column."""
    return fz.init_factors(load_table(spark, data_dir, "rating_files"), rank)


def _ones(shapes: DataFrame, rank: int) -> tuple[DataFrame, DataFrame]:
    f = fz.init_factors(shapes, rank)
    return f.where(F.col("side") == "u").drop("side"), f.where(F.col("side") == "v").drop("side")


def rating_uv_rows(spark: SparkSession, data_dir: str, rank: int = 2) -> DataFrame:
    """One row sweep of UV from all ones: ``(file, id, features)``."""
    cells, shapes = _rating_inputs(spark, data_dir)
    u0, v0 = _ones(shapes, rank)
    return fz.uv_update_rows(cells, u0, v0, rank)


def rating_uv_columns(spark: SparkSession, data_dir: str, rank: int = 2) -> DataFrame:
    """The column sweep after :func:`rating_uv_rows`: ``(file, id, features)``."""
    cells, shapes = _rating_inputs(spark, data_dir)
    u0, v0 = _ones(shapes, rank)
    u1 = fz.uv_update_rows(cells, u0, v0, rank)
    return fz.uv_update_columns(cells, u1, v0, rank)


def rating_rmse_observed(spark: SparkSession, data_dir: str, rank: int = 2) -> DataFrame:
    """``(file, rmse)`` after one UV iteration, over nonzero cells per input line."""
    cells, shapes = _rating_inputs(spark, data_dir)
    u0, v0 = _ones(shapes, rank)
    u1 = fz.uv_update_rows(cells, u0, v0, rank)
    v1 = fz.uv_update_columns(cells, u1, v0, rank)
    return fz.rmse_observed(cells, u1, v1)


def _sides(u: DataFrame, v: DataFrame) -> DataFrame:
    return u.select("file", F.lit("u").alias("side"), "id", "features").unionByName(
        v.select("file", F.lit("v").alias("side"), "id", "features")
    )


def rating_uv_factors(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5) -> DataFrame:
    """``(file, side, id, features)`` after ``iterations`` UV sweeps; each iteration persisted."""
    cells, shapes = _rating_inputs(spark, data_dir)
    run = _run_dir(spark, "uv_decompose", data_dir, rank=rank, iterations=iterations)
    u, v, _ = fz.uv_decompose(cells, shapes, rank, iterations, state_dir=run)
    return _sides(u, v)


def rating_predictions(spark: SparkSession, data_dir: str, cells: str = "stored") -> DataFrame:
    """``(file, i, j, prediction)`` from one UV iteration at rank 2, stored or all cells."""
    ratings, shapes = _rating_inputs(spark, data_dir)
    run = _run_dir(spark, "uv_decompose", data_dir, rank=2, iterations=1)
    u, v, _ = fz.uv_decompose(ratings, shapes, 2, 1, state_dir=run)
    if cells == "stored":
        return fz.predict(ratings, u, v)
    if cells == "all":
        return fz.predict_all(u, v)
    raise ValueError("cells must be 'stored' or 'all'")


def rating_ridge_gram(spark: SparkSession, data_dir: str, rank: int = 2, reg: float = 0.01) -> DataFrame:
    """``(file, p, q, v)`` of ``Y'Y + reg*m*I`` for the asymmetric column start."""
    shapes = load_table(spark, data_dir, "rating_files")
    return fz.ridge_gram(fz.asymmetric_factors(shapes, rank), rank, reg)


def _als_rows(spark: SparkSession, data_dir: str, rank: int, reg: float) -> DataFrame:
    cells, shapes = _rating_inputs(spark, data_dir)
    v = fz.asymmetric_factors(shapes, rank)
    rows = fz.declared_ids(shapes, "n_rows")
    return fz.als_update(cells, v, rows, rank, reg)


def rating_als_rows(spark: SparkSession, data_dir: str, rank: int = 2, reg: float = 0.01) -> DataFrame:
    """``(file, id, features)``: one ridge update of every row from the asymmetric column start."""
    return _als_rows(spark, data_dir, rank, reg)


def rating_rmse_dense(spark: SparkSession, data_dir: str, rank: int = 2, reg: float = 0.01) -> DataFrame:
    """``(file, rmse)`` over every declared cell after that row update, missing cells as 0."""
    cells, shapes = _rating_inputs(spark, data_dir)
    u = _als_rows(spark, data_dir, rank, reg)
    v = fz.asymmetric_factors(shapes, rank)
    return fz.rmse_dense(cells, u, v, shapes, rank)


def rating_als_factors(
    spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, init: str = "ones"
) -> DataFrame:
    """``(file, side, id, features)`` after ``iterations`` of ALS; each iteration persisted."""
    cells, shapes = _rating_inputs(spark, data_dir)
    run = _run_dir(spark, "als", data_dir, rank=rank, iterations=iterations, init=init)
    u, v, _ = fz.als(cells, shapes, rank, iterations, init=init, state_dir=run)
    return _sides(u, v)


def rating_als_asymmetric_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, iteration, rmse)`` of rank-2 ALS from the asymmetric start, 5 iterations."""
    cells, shapes = _rating_inputs(spark, data_dir)
    run = _run_dir(spark, "als_asymmetric_trace", data_dir)
    _, _, trace = fz.als(cells, shapes, 2, 5, init="asymmetric", state_dir=run)
    return trace


def _trace_job(spark: SparkSession, data_dir: str, job: str, method: str, rank: int, iterations: int) -> DataFrame:
    run = _run_dir(spark, job, data_dir, rank=rank, iterations=iterations)
    files = load_table(spark, data_dir, "rating_files")
    lines = load_table(spark, data_dir, "rating_lines")
    _quarantine(src.parse_rating_lines(lines, files), f"{run}/quarantine")
    cells = src.read_ratings(lines, files)
    shapes = files.select("file", "n_rows", "n_cols")
    if method == "als":
        _, _, trace = fz.als(cells, shapes, rank, iterations, state_dir=f"{run}/state")
    else:
        _, _, trace = fz.uv_decompose(cells, shapes, rank, iterations, state_dir=f"{run}/state")
    trace = workspace.write_table(trace, f"{run}/trace")
    sinks.write_rmse_trace(trace, f"{run}/output", mode="overwrite")
    return trace


def als_trace_job(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5) -> DataFrame:
    """End-to-end ALS of every exported matrix: ``(file, iteration, rmse)``.

    Missing cells count as 0 and the start is all ones (exact
    constant-vector form).  A text trace, one ``%5.4f`` line per iteration,
    is written per input file; a rerun resumes from stored iterations.
    """
    return _trace_job(spark, data_dir, "als_trace_job", "als", rank, iterations)


def uv_trace_job(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5) -> DataFrame:
    """End-to-end UV decomposition of every exported matrix: ``(file, iteration, rmse)``."""
    return _trace_job(spark, data_dir, "uv_trace_job", "uv", rank, iterations)


def rmse_trace_lines(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5) -> DataFrame:
    """``(file, iteration, line)`` of the ALS trace files, read back."""
    run = _run_dir(spark, "als_trace_job", data_dir, rank=rank, iterations=iterations)
    als_trace_job(spark, data_dir, rank, iterations)
    from minekit.sources.text import read_text_lines

    written = read_text_lines(spark, f"{run}/output")
    return written.select(F.col("trace_of").alias("file"), F.col("line_no").cast("int").alias("iteration"), "line")


# ============================================================================
# Audit of all feeds


def feed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feed, file, lines, rejected)`` for every file of the four feeds.

    Rejections are those of each feed's reader; superseded but valid lines
    are not rejections.  The rejected lines themselves are written with
    their feed, file and line number to ``quarantine``.
    """
    run = _run_dir(spark, "feed_line_audit", data_dir)
    files = load_table(spark, data_dir, "rating_files")
    parsed = {
        "watch_lines": src.parse_watch_lines(load_table(spark, data_dir, "watch_lines")),
        "basket_lines": src.parse_basket_lines(load_table(spark, data_dir, "basket_lines")),
        "matrix_lines": src.parse_matrix_lines(load_table(spark, data_dir, "matrix_lines")),
        "rating_lines": src.parse_rating_lines(load_table(spark, data_dir, "rating_lines"), files),
    }
    flagged = None
    for feed, df in parsed.items():
        part = df.select(F.lit(feed).alias("feed"), "file", "line_no", "line", "error")
        flagged = part if flagged is None else flagged.unionByName(part)
    flagged.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{run}/quarantine")
    return flagged.groupBy("feed", "file").agg(
        F.count("*").alias("lines"), F.count("error").alias("rejected")
    )


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, tables as views by name).

_INT = "'[+-]?[0-9]+'"

CHECKOUT_BASKETS_SQL = """
SELECT file, line_no, list_sort(list_distinct(string_split(line, ','))) AS items FROM basket_lines
"""

FREQUENT_CHECKOUT_ITEMS_SQL = """
WITH b AS (SELECT list_distinct(string_split(line, ',')) AS items FROM basket_lines),
n AS (SELECT count(*) AS n FROM basket_lines),
c AS (SELECT item, count(*) AS support FROM (SELECT unnest(items) AS item FROM b) GROUP BY item)
SELECT item, support FROM c, n WHERE support >= ceil(CAST(1 AS DOUBLE) / 256 * n)
"""

MATRIX_A_ENTRIES_SQL = f"""
WITH p AS (SELECT file, line_no, string_split(line, ',') AS f FROM matrix_lines WHERE matrix = 'a')
SELECT file, line_no, TRY_CAST(f[1] AS BIGINT) AS i, TRY_CAST(f[2] AS BIGINT) AS j, TRY_CAST(f[3] AS BIGINT) AS v
FROM p
WHERE len(f) >= 3
  AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT}) AND regexp_full_match(f[3], {_INT})
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

MATRIX_B_ENTRIES_SQL = MATRIX_A_ENTRIES_SQL.replace("matrix = 'a'", "matrix = 'b'")

MATRIX_PARTIAL_PRODUCTS_SQL = f"""
WITH a AS ({MATRIX_A_ENTRIES_SQL}), b AS ({MATRIX_B_ENTRIES_SQL})
SELECT a.file AS a_file, a.line_no AS a_line_no, b.file AS b_file, b.line_no AS b_line_no,
       a.i AS i, a.j AS k, b.j AS j, a.v * b.v AS v
FROM a JOIN b ON a.j = b.i
"""

MATRIX_PRODUCT_SQL = f"""
WITH a AS ({MATRIX_A_ENTRIES_SQL}), b AS ({MATRIX_B_ENTRIES_SQL})
SELECT a.i AS i, b.j AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM a JOIN b ON a.j = b.i
GROUP BY a.i, b.j
"""

RATING_CELLS_SQL = f"""
WITH p AS (
  SELECT l.file, l.line_no, string_split(l.line, ',') AS f, r.n_rows, r.n_cols
  FROM rating_lines l JOIN rating_files r ON l.file = r.file
), t AS (
  SELECT file, line_no, n_rows, n_cols,
         TRY_CAST(f[1] AS BIGINT) AS i, TRY_CAST(f[2] AS BIGINT) AS j, TRY_CAST(f[3] AS BIGINT) AS v
  FROM p
  WHERE len(f) = 3
    AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT}) AND regexp_full_match(f[3], {_INT})
)
SELECT file, i, j, CAST(arg_max(v, line_no) AS DOUBLE) AS v, count(*) AS n_lines
FROM t
WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
  AND i BETWEEN 1 AND n_rows AND j BETWEEN 1 AND n_cols
GROUP BY file, i, j
"""

WATCH_SETS_SQL = f"""
WITH p AS (SELECT file, line_no, string_split(line, ',') AS f FROM watch_lines),
t AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(substr(f[1], 2), {_INT}) THEN TRY_CAST(substr(f[1], 2) AS BIGINT) END AS id,
         f[2:] AS items
  FROM p
), valid AS (
  SELECT * FROM t
  WHERE id IS NOT NULL AND len(items) >= 1
    AND list_bool_and(list_transform(items, lambda x: regexp_full_match(trim(x), {_INT})
                                               AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))
), ranked AS (
  SELECT id, items, row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) AS pos FROM valid
)
SELECT id, list_sort(list_distinct(items)) AS items FROM ranked WHERE pos = 1
"""

WATCH_SIGNATURES_SQL = f"""
WITH sets AS ({WATCH_SETS_SQL})
SELECT id, list_transform(range(20), lambda h: list_min(list_transform(items,
         lambda x: (3 * (((CAST(trim(x) AS BIGINT) % 100) + 100) % 100) + 13 * h) % 100))) AS signature
FROM sets
"""

WATCH_BAND_BUCKETS_SQL = f"""
WITH sig AS ({WATCH_SIGNATURES_SQL})
SELECT id, CAST(b AS INTEGER) AS band, signature[4 * b + 1 : 4 * b + 4] AS bucket
FROM sig CROSS JOIN range(5) AS t(b)
"""

WATCH_CANDIDATE_PAIRS_SQL = f"""
WITH bk AS ({WATCH_BAND_BUCKETS_SQL})
SELECT DISTINCT x.id AS a, y.id AS b
FROM bk x JOIN bk y ON x.band = y.band AND x.bucket = y.bucket AND x.id < y.id
"""

WATCH_PAIR_SIMILARITY_SQL = f"""
WITH sets AS ({WATCH_SETS_SQL}), pairs AS ({WATCH_CANDIDATE_PAIRS_SQL})
SELECT p.a AS a, p.b AS b,
       CAST(len(list_intersect(x.items, y.items)) AS DOUBLE)
         / (len(x.items) + len(y.items) - len(list_intersect(x.items, y.items))) AS jaccard
FROM pairs p JOIN sets x ON p.a = x.id JOIN sets y ON p.b = y.id
"""

WATCH_TOP_NEIGHBORS_SQL = f"""
WITH s AS ({WATCH_PAIR_SIMILARITY_SQL}),
both_ways AS (SELECT a AS id, b AS neighbor, jaccard FROM s UNION ALL SELECT b AS id, a AS neighbor, jaccard FROM s),
ranked AS (
  SELECT id, neighbor, jaccard,
         CAST(row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, neighbor ASC) AS INTEGER) AS rank
  FROM both_ways
)
SELECT id, neighbor, jaccard, rank FROM ranked WHERE rank <= 5
"""

WATCH_SIMILAR_SETS_SQL = f"""
WITH top AS ({WATCH_TOP_NEIGHBORS_SQL})
SELECT id, list_sort(list(neighbor)) AS neighbors FROM top GROUP BY id
"""

WATCH_BUCKET_SIZES_SQL = f"""
WITH bk AS ({WATCH_BAND_BUCKETS_SQL})
SELECT band, bucket, count(*) AS n_ids, count(*) * (count(*) - 1) // 2 AS n_pairs
FROM bk GROUP BY band, bucket
"""

WATCH_EXACT_NEIGHBORS_SQL = f"""
WITH sets AS ({WATCH_SETS_SQL}),
postings AS (SELECT id, len(items) AS n, unnest(items) AS item FROM sets),
shared AS (
  SELECT x.id AS a, y.id AS b, any_value(x.n) AS na, any_value(y.n) AS nb, count(*) AS inter
  FROM postings x JOIN postings y ON x.item = y.item AND x.id < y.id
  GROUP BY x.id, y.id
),
scored AS (SELECT a, b, CAST(inter AS DOUBLE) / (na + nb - inter) AS jaccard FROM shared),
both_ways AS (SELECT a AS id, b AS neighbor, jaccard FROM scored UNION ALL SELECT b, a, jaccard FROM scored),
ranked AS (
  SELECT id, neighbor, jaccard,
         CAST(row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, neighbor ASC) AS INTEGER) AS rank
  FROM both_ways
)
SELECT id, neighbor, jaccard, rank FROM ranked WHERE rank <= 5
"""

RATING_INITIAL_FACTORS_SQL = """
SELECT file, 'u' AS side, unnest(range(1, n_rows + 1)) AS id, [1.0, 1.0]::DOUBLE[] AS features FROM rating_files
UNION ALL
SELECT file, 'v' AS side, unnest(range(1, n_cols + 1)) AS id, [1.0, 1.0]::DOUBLE[] AS features FROM rating_files
"""

RATING_RIDGE_GRAM_SQL = """
WITH y AS (SELECT file, n_cols AS m, unnest(range(1, n_cols + 1)) AS j FROM rating_files),
v AS (SELECT file, m, 1 + ((j * 1) % 7) / 8.0 AS y1, 1 + ((j * 2) % 7) / 8.0 AS y2 FROM y),
g AS (SELECT file, any_value(m) AS m, sum(y1 * y1) AS g11, sum(y1 * y2) AS g12, sum(y2 * y2) AS g22
      FROM v GROUP BY file)
SELECT file, 1 AS p, 1 AS q, CAST(g11 + 0.01 * m AS DOUBLE) AS v FROM g
UNION ALL SELECT file, 1, 2, CAST(g12 AS DOUBLE) FROM g
UNION ALL SELECT file, 2, 1, CAST(g12 AS DOUBLE) FROM g
UNION ALL SELECT file, 2, 2, CAST(g22 + 0.01 * m AS DOUBLE) FROM g
"""

FEED_LINE_AUDIT_SQL = f"""
WITH watch AS (
  SELECT 'watch_lines' AS feed, file, line_no, string_split(line, ',') AS f FROM watch_lines
), watch_flag AS (
  SELECT feed, file,
         NOT (regexp_full_match(substr(f[1], 2), {_INT}) AND TRY_CAST(substr(f[1], 2) AS BIGINT) IS NOT NULL
              AND len(f) >= 2
              AND list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(trim(x), {_INT})
                                                        AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))) AS bad
  FROM watch
), basket_flag AS (
  SELECT 'basket_lines' AS feed, file, false AS bad FROM basket_lines
), matrix_flag AS (
  SELECT 'matrix_lines' AS feed, file,
         NOT (len(f) >= 3 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
              AND regexp_full_match(f[3], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
              AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) AS bad
  FROM (SELECT file, string_split(line, ',') AS f FROM matrix_lines)
), rating_flag AS (
  SELECT 'rating_lines' AS feed, l.file AS file,
         NOT coalesce(len(f) = 3 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
              AND regexp_full_match(f[3], {_INT})
              AND TRY_CAST(f[1] AS BIGINT) BETWEEN 1 AND r.n_rows
              AND TRY_CAST(f[2] AS BIGINT) BETWEEN 1 AND r.n_cols
              AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS bad
  FROM (SELECT file, string_split(line, ',') AS f FROM rating_lines) l
  LEFT JOIN rating_files r ON l.file = r.file
), flagged AS (
  SELECT * FROM watch_flag UNION ALL SELECT * FROM basket_flag
  UNION ALL SELECT * FROM matrix_flag UNION ALL SELECT * FROM rating_flag
)
SELECT feed, file, count(*) AS lines, CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS rejected
FROM flagged GROUP BY feed, file
"""
