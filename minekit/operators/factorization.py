"""Matrix factorization of rating matrices: UV decomposition and ALS.

Data model.  Rating cells are rows ``(file, i, j, v[, n_lines])`` with
1-based indices; ``file`` names the problem, so many matrices are solved
side by side in one plan.  The declared shapes come from a manifest
``(file, n_rows, n_cols)``.  A factor table holds
``(file, id, features ARRAY<DOUBLE>)`` and covers the whole declared shape,
rated or not.

Both methods never build a dense matrix.  A sweep over rows is one
equi-join of the cells with the column factors and one grouped aggregate
of the f*(f+1)/2 Gram sums and f right-hand sums per row (partial
aggregation map-side), then a row-local solve in column expressions.
Column sweeps swap the roles.  The column sweep also keeps, for each
column, what its cells add to the squared error, so an iteration's error
is a sum over the columns and never a further pass over the cells.  Every
iteration's factors are written below a state folder, which cuts the
lineage and lets a stopped run resume with the same trace.

UV decomposition (unregularized coordinate descent over nonzero cells):
with ``G = sum_j v_j v_j'`` and ``b = sum_j R_ij v_j`` over row ``i``'s
nonzero cells, ``u[p] = (b[p] - sum_{q != p} G[p,q] u[q]) / G[p,p]`` for
``p = 0 .. f-1`` in order, each step seeing the previous ones (one
Gauss-Seidel pass).  A zero ``G[p,p]`` or a row without cells leaves the
value unchanged.

ALS (missing cells are real zeros): ``u_i = (V'V + reg*m*I)^-1 sum_j R_ij v_j``.
From an all-ones start every factor stays a constant vector in exact
arithmetic, so that case is solved in its scalar form
``u_i = sum_j R_ij v_j / (f * sum_j v_j^2 + reg*m)``, which is exact and
immune to the round-off that breaks the symmetry of a general solver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit import workspace
from minekit.functions.arrays import dot

# Ids generated per task when a declared shape is expanded into rows.
IDS_PER_TASK = 1 << 20
# Rows whose predictions for all columns one task makes.
ROWS_PER_BLOCK = 1_000
# Rows that exist once per problem are broadcast for up to so many problems.
BROADCAST_PROBLEMS = 10_000


# ----------------------------------------------------------------------------
# Shapes and initial factors


def declared_ids(shapes: DataFrame, count_col: str) -> DataFrame:
    """``(file, id)`` for ``id = 1 .. <count_col>`` of every manifest row.

    Each problem's range is cut into chunks of ``IDS_PER_TASK`` ids and the
    chunks are spread over tasks before they are expanded, so a large shape
    is not generated by one task.
    """
    chunks = shapes.select(
        "file",
        F.col(count_col).alias("_n"),
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.ceil(F.col(count_col) / F.lit(IDS_PER_TASK)) - 1, F.lit(0)))
        ).alias("_chunk"),
    ).where(F.col("_n") > 0)
    chunks = chunks.repartition("file", "_chunk")
    start = F.col("_chunk") * F.lit(IDS_PER_TASK) + 1
    stop = F.least(F.col("_n"), start + IDS_PER_TASK - 1)
    return chunks.select("file", F.explode(F.sequence(start.cast("bigint"), stop.cast("bigint"))).alias("id"))


def init_factors(shapes: DataFrame, rank: int = 2) -> DataFrame:
    """``(file, side, id, features)``: every component 1.0, for rows ('u') and columns ('v')."""
    ones = F.array_repeat(F.lit(1.0), rank)
    u = declared_ids(shapes, "n_rows").select("file", F.lit("u").alias("side"), "id", ones.alias("features"))
    v = declared_ids(shapes, "n_cols").select("file", F.lit("v").alias("side"), "id", ones.alias("features"))
    return u.unionByName(v)


def asymmetric_factors(shapes: DataFrame, rank: int = 2, count_col: str = "n_cols") -> DataFrame:
    """``(file, id, features)`` with ``Y[j, p] = 1 + ((j*p) mod 7) / 8`` for ``p = 1 .. rank``.

    A start whose components differ, so the rank-f model does not collapse
    to rank one.
    """
    feats = F.transform(
        F.sequence(F.lit(1), F.lit(rank)),
        lambda p: F.lit(1.0) + F.pmod(F.col("id") * p, F.lit(7)).cast("double") / F.lit(8.0),
    )
    return declared_ids(shapes, count_col).select("file", "id", feats.alias("features"))


def _beside(rows: DataFrame, per_problem: DataFrame, problems: int) -> DataFrame:
    """``rows`` with the one row that ``per_problem`` holds for their ``file``.

    With few problems each has very many rows, which must not meet on one
    key: the other side is small then and is broadcast.
    """
    return rows.join(F.broadcast(per_problem) if problems <= BROADCAST_PROBLEMS else per_problem, "file")


# ----------------------------------------------------------------------------
# Predictions and errors


def _with_factors(cells: DataFrame, u: DataFrame, v: DataFrame, how: str = "inner") -> DataFrame:
    """``cells`` plus the factors of their row (``_u``) and column (``_v``)."""
    uu = u.select("file", F.col("id").alias("i"), F.col("features").alias("_u"))
    vv = v.select("file", F.col("id").alias("j"), F.col("features").alias("_v"))
    return cells.join(uu, ["file", "i"], how).join(vv, ["file", "j"], how)


def predict(cells: DataFrame, u: DataFrame, v: DataFrame) -> DataFrame:
    """``(file, i, j, prediction)`` = ``u_i . v_j`` for the given cells."""
    joined = _with_factors(cells.select("file", "i", "j"), u, v)
    return joined.select("file", "i", "j", dot(F.col("_u"), F.col("_v")).alias("prediction"))


def predict_all(u: DataFrame, v: DataFrame, blocks: int | None = None) -> DataFrame:
    """``(file, i, j, prediction)`` for every cell of every problem.

    The output is ``n*m`` rows per problem by definition.  Rows of ``U`` are
    hashed into ``blocks`` groups and every column factor is sent to each
    group, so the product is spread over ``blocks`` tasks per problem
    instead of one.  Without ``blocks`` there is one for each ``ROWS_PER_BLOCK`` rows of ``U``.
    """
    if blocks is None:
        blocks = max(1, -(-u.count() // ROWS_PER_BLOCK))
    uu = u.select("file", F.col("id").alias("i"), F.col("features").alias("_u"), F.pmod(F.col("id"), F.lit(blocks)).cast("int").alias("_b"))
    vv = v.select("file", F.col("id").alias("j"), F.col("features").alias("_v"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_b"))
    # A fixed number of partitions: the few bytes of a block stand for many cells.
    parts = max(blocks, int(u.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    joined = uu.repartition(parts, "file", "_b").join(vv, ["file", "_b"])
    return joined.select("file", "i", "j", dot(F.col("_u"), F.col("_v")).alias("prediction"))


def rmse_observed(ratings: DataFrame, u: DataFrame, v: DataFrame) -> DataFrame:
    """``(file, rmse)`` over nonzero cells, divided by the number of input lines.

    The denominator ``L`` is the sum of ``n_lines`` over all cells
    (repeated lines and explicit zeros count); cells without ``n_lines``
    count once.  One pass: every cell is joined with its two factors and a
    single grouped aggregate sums both the squared errors and the lines.
    """
    lines = F.col("n_lines") if "n_lines" in ratings.columns else F.lit(1)
    joined = _with_factors(ratings.select("file", "i", "j", "v", lines.alias("_lines")), u, v, "left")
    err = F.col("v") - dot(F.col("_u"), F.col("_v"))
    sums = joined.groupBy("file").agg(
        F.sum(F.when(F.col("v") != 0, err * err).otherwise(F.lit(0.0))).alias("_sse"),
        F.sum("_lines").alias("_L"),
    )
    return sums.select("file", F.sqrt(F.col("_sse") / F.col("_L")).alias("rmse"))


def gram_entries(factors: DataFrame, rank: int) -> list[Column]:
    """Aggregates ``g_p_q = sum features[p]*features[q]`` for ``p <= q``."""
    feats = F.col("features")
    return [
        F.sum(F.get(feats, p) * F.get(feats, q)).alias(f"g_{p}_{q}") for p in range(rank) for q in range(p, rank)
    ]


def gram(factors: DataFrame, rank: int) -> DataFrame:
    """``(file, g_p_q ..., _rows)``: ``Y'Y`` of each problem's factor table and its row count."""
    return factors.groupBy("file").agg(*gram_entries(factors, rank), F.count("*").alias("_rows"))


def ridge_gram(factors: DataFrame, rank: int, reg: float = 0.01) -> DataFrame:
    """``(file, p, q, v)``: ``Y'Y + reg * rows(Y) * I`` with 1-based ``p, q``, both triangles.

    ``rows(Y)`` counts every row of the factor table, i.e. the declared size
    of that side.
    """
    g = gram(factors, rank)
    entries = []
    for p in range(rank):
        for q in range(rank):
            a, b = min(p, q), max(p, q)
            val = F.col(f"g_{a}_{b}") + (F.lit(reg) * F.col("_rows") if p == q else F.lit(0.0))
            entries.append(F.struct(F.lit(p + 1).alias("p"), F.lit(q + 1).alias("q"), val.alias("v")))
    return g.select("file", F.inline(F.array(*entries)))


def _model_square(rank: int) -> Column:
    """``sum (u_i . v_j)^2`` over all cells, from the Gram entries of both sides (``u.g_p_q`` and ``v.g_p_q``)."""
    terms = [
        F.lit(1.0 if p == q else 2.0) * F.col(f"u.g_{p}_{q}") * F.col(f"v.g_{p}_{q}")
        for p in range(rank)
        for q in range(p, rank)
    ]
    return sum(terms[1:], terms[0])


def dense_sse_parts(ratings: DataFrame, u: DataFrame, v: DataFrame, rank: int) -> DataFrame:
    """``(file, sse)`` over all cells, missing cells as 0, without a dense matrix.

    ``SSE = sum R^2 - 2 sum R (u_i . v_j) + sum_{p,q} (U'U)[p,q] (V'V)[p,q]``,
    the first two sums over stored cells only.
    """
    stored = _with_factors(ratings.select("file", "i", "j", "v"), u, v)
    cell_terms = stored.groupBy("file").agg(
        F.sum(F.col("v") * F.col("v")).alias("_r2"), F.sum(F.col("v") * dot(F.col("_u"), F.col("_v"))).alias("_rp")
    )
    frob = gram(u, rank).alias("u").join(gram(v, rank).alias("v"), "file").select("file", _model_square(rank).alias("_pp"))
    return frob.join(cell_terms, "file", "left").select(
        "file",
        (F.coalesce("_r2", F.lit(0.0)) - 2 * F.coalesce("_rp", F.lit(0.0)) + F.col("_pp")).alias("sse"),
    )


def rmse_dense(ratings: DataFrame, u: DataFrame, v: DataFrame, shapes: DataFrame, rank: int) -> DataFrame:
    """``(file, rmse)`` = ``sqrt(max(SSE, 0) / (n*m))`` over every cell of the declared shape."""
    sse = dense_sse_parts(ratings, u, v, rank)
    cells = shapes.select("file", (F.col("n_rows") * F.col("n_cols")).cast("double").alias("_cells"))
    return sse.join(cells, "file").select(
        "file", F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("_cells")).alias("rmse")
    )


# ----------------------------------------------------------------------------
# UV decomposition


def _swap(ratings: DataFrame) -> DataFrame:
    return ratings.select("file", F.col("j").alias("i"), F.col("i").alias("j"), "v")


def _uv_sweep(ratings: DataFrame, target: DataFrame, fixed: DataFrame, rank: int, errors: bool = False) -> DataFrame:
    """One Gauss-Seidel pass over every row of ``target`` (rows ``i``) with ``fixed`` (rows ``j``).

    With ``errors`` each row also has ``sse``, the squared error of its cells after the pass:
    ``sum R^2 - 2 u.b + u'Gu``.
    """
    observed = ratings.select("file", "i", "j", "v").where(F.col("v") != 0)
    joined = observed.join(fixed.select("file", F.col("id").alias("j"), "features"), ["file", "j"])
    sums = joined.groupBy("file", "i").agg(
        *gram_entries(joined, rank),
        *[F.sum(F.col("v") * F.get(F.col("features"), p)).alias(f"b_{p}") for p in range(rank)],
        F.sum(F.col("v") * F.col("v")).alias("_r2"),
    )
    merged = target.select("file", F.col("id").alias("i"), "features").join(sums, ["file", "i"], "left")
    g = F.array(
        *[F.array(*[F.col(f"g_{min(p, q)}_{max(p, q)}") for q in range(rank)]) for p in range(rank)]
    )
    b = F.array(*[F.col(f"b_{p}") for p in range(rank)])

    def step(u: Column, p: Column) -> Column:
        row = F.get(g, p)
        diag = F.get(row, p)
        others = F.aggregate(
            F.sequence(F.lit(0), F.lit(rank - 1)),
            F.lit(0.0),
            lambda acc, q: acc + F.when(q != p, F.get(row, q) * F.get(u, q)).otherwise(F.lit(0.0)),
        )
        new = (F.get(b, p) - others) / diag
        return F.transform(
            u, lambda x, idx: F.when((idx == p) & diag.isNotNull() & (diag != 0), new).otherwise(x)
        )

    swept = F.aggregate(F.sequence(F.lit(0), F.lit(rank - 1)), F.col("features"), step)
    if not errors:
        return merged.select("file", F.col("i").alias("id"), swept.alias("features"))
    done = merged.select("file", F.col("i").alias("id"), swept.alias("features"), "_r2", g.alias("_g"), b.alias("_b"))
    feats = F.col("features")
    sse = F.col("_r2") - 2 * dot(feats, F.col("_b")) + dot(feats, F.transform("_g", lambda row: dot(row, feats)))
    return done.select("file", "id", "features", F.coalesce(sse, F.lit(0.0)).alias("sse"))


def uv_update_rows(ratings: DataFrame, u: DataFrame, v: DataFrame, rank: int) -> DataFrame:
    """One ordered coordinate-descent sweep of ``U`` over nonzero cells with ``V`` fixed."""
    return _uv_sweep(ratings, u, v, rank)


def uv_update_columns(ratings: DataFrame, u: DataFrame, v: DataFrame, rank: int) -> DataFrame:
    """The same sweep of ``V`` using the given (just updated) ``U``."""
    return _uv_sweep(_swap(ratings), v, u, rank)


def _state(spark: SparkSession, state_dir: str | None, kind: str) -> str:
    if state_dir is not None:
        return state_dir
    return f"{workspace.checkpoint_root(spark)}/minekit/{kind}/run-{uuid.uuid4().hex}"


def _iterate(
    spark: SparkSession,
    state_dir: str,
    iterations: int,
    start: tuple[DataFrame, DataFrame],
    new_u: Callable[[DataFrame, DataFrame], DataFrame],
    new_v: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[tuple[DataFrame, DataFrame]]:
    """The factors after each iteration, which first replaces ``u`` by ``new_u(u, v)`` and then ``v`` by ``new_v(u, v)``.

    Both are stored as ``iter=<t>/u`` and ``iter=<t>/v``.  Complete tables
    are read back instead of recomputed, which is how a rerun resumes.
    """
    u, v = start
    done = []
    for t in range(1, iterations + 1):
        u = workspace.stored_once(new_u(u, v), f"{state_dir}/iter={t}/u")
        v = workspace.stored_once(new_v(u, v), f"{state_dir}/iter={t}/v")
        done.append((u, v))
    return done


def _union_iterations(parts: list[DataFrame]) -> DataFrame:
    """The rows of all iterations, numbered from 1 in the column ``iteration``."""
    return reduce(DataFrame.unionByName, (p.withColumn("iteration", F.lit(t)) for t, p in enumerate(parts, 1)))


def _store_ratings(spark: SparkSession, ratings: DataFrame, state_dir: str) -> DataFrame:
    path = f"{state_dir}/ratings"
    if not workspace.is_complete(spark, path):
        cols = ["file", "i", "j", "v"] + (["n_lines"] if "n_lines" in ratings.columns else [])
        ratings.select(*cols).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def uv_decompose(
    ratings: DataFrame,
    shapes: DataFrame,
    rank: int = 2,
    iterations: int = 5,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """UV decomposition: ``(u, v, trace)`` after ``iterations`` row-then-column sweeps.

    Starts from all ones; no convergence test.  ``trace`` holds
    ``(file, iteration, rmse)`` with :func:`rmse_observed` after each
    iteration.  Factors of every iteration are stored under ``state_dir``.
    """
    spark = ratings.sparkSession
    state_dir = _state(spark, state_dir, "uv")
    cells = _store_ratings(spark, ratings, state_dir)
    ones = init_factors(shapes, rank)
    u0 = ones.where(F.col("side") == "u").drop("side")
    v0 = ones.where(F.col("side") == "v").drop("side")

    done = _iterate(
        spark, state_dir, iterations, (u0, v0),
        lambda u, v: uv_update_rows(cells, u, v, rank),
        lambda u, v: _uv_sweep(_swap(cells), v, u, rank, errors=True),
    )
    errors = _union_iterations([v for _, v in done]).groupBy("file", "iteration").agg(F.sum("sse").alias("_sse"))
    lines = cells.groupBy("file").agg(F.sum(F.col("n_lines") if "n_lines" in cells.columns else F.lit(1)).alias("_L"))
    trace = errors.join(lines, "file").select(
        "file", "iteration", F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("_L")).alias("rmse")
    )
    u, v = done[-1]
    return u, v.select("file", "id", "features"), trace


# ----------------------------------------------------------------------------
# Alternating least squares


def _ridge_inverses(fixed: DataFrame, rank: int, reg: float) -> DataFrame:
    """``(file, _inv ARRAY<ARRAY<DOUBLE>>)``: ``(Y'Y + reg*rows(Y)*I)^-1`` per problem, each inverted in a task."""

    def invert(entries: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((rank, rank))
        matrix[entries["p"] - 1, entries["q"] - 1] = entries["v"]
        return pd.DataFrame({"file": entries["file"].iloc[:1], "_inv": [np.linalg.inv(matrix).tolist()]})

    return ridge_gram(fixed, rank, reg).groupBy("file").applyInPandas(invert, "file string, _inv array<array<double>>")


def als_update(
    ratings: DataFrame,
    fixed: DataFrame,
    targets: DataFrame,
    rank: int,
    reg: float = 0.01,
    problems: int | None = None,
    cross: bool = False,
) -> DataFrame:
    """Ridge least-squares update of every target row with the other side fixed.

    ``u_i = (Y'Y + reg*rows(Y)*I)^-1 * sum_j R_ij y_j``; ``ratings`` holds
    ``(file, i, j, v)`` with ``i`` indexing ``targets`` (rows ``(file, id)``)
    and ``j`` indexing ``fixed``.  Missing and zero cells add nothing, and
    a target without cells gets the zero vector.  ``problems`` is the number of
    files, counted when not given.  With ``cross`` each row also has
    ``cross = u_i . sum_j R_ij y_j``, its cells' part of ``sum R (u_i . y_j)``.
    """
    if problems is None:
        problems = targets.select("file").distinct().count()
    joined = ratings.select("file", "i", "j", "v").join(
        fixed.select("file", F.col("id").alias("j"), "features"), ["file", "j"]
    )
    rhs = joined.groupBy("file", "i").agg(
        *[F.sum(F.col("v") * F.get(F.col("features"), p)).alias(f"b_{p}") for p in range(rank)]
    )
    merged = _beside(
        targets.select("file", F.col("id").alias("i")).join(rhs, ["file", "i"], "left"),
        _ridge_inverses(fixed, rank, reg),
        problems,
    )
    b = F.array(*[F.coalesce(F.col(f"b_{p}"), F.lit(0.0)) for p in range(rank)])
    solved = merged.select("file", F.col("i").alias("id"), F.transform("_inv", lambda row: dot(row, b)).alias("features"), b.alias("_b"))
    crossed = [dot(F.col("features"), F.col("_b")).alias("cross")] if cross else []
    return solved.select("file", "id", "features", *crossed)


def _scalar_update(
    ratings: DataFrame, fixed: DataFrame, targets: DataFrame, rank: int, reg: float, n_fixed: str, problems: int
) -> DataFrame:
    """Exact ALS step from a constant-vector start: every component the same scalar; with ``cross`` as in ``als_update``."""
    fixed_s = fixed.select("file", F.col("id").alias("j"), F.get(F.col("features"), 0).alias("_y"))
    norm = fixed_s.groupBy("file").agg(F.sum(F.col("_y") * F.col("_y")).alias("_yy"))
    joined = ratings.select("file", "i", "j", "v").join(fixed_s, ["file", "j"])
    rhs = joined.groupBy("file", "i").agg(F.sum(F.col("v") * F.col("_y")).alias("_b"))
    rows = targets.select("file", F.col("id").alias("i"), F.col(n_fixed).alias("_m")).join(rhs, ["file", "i"], "left")
    b = F.coalesce(F.col("_b"), F.lit(0.0))
    scalar = b / (F.lit(float(rank)) * F.col("_yy") + F.lit(reg) * F.col("_m"))
    return _beside(rows, norm, problems).select(
        "file", F.col("i").alias("id"), F.array_repeat(scalar, rank).alias("features"), (F.lit(rank) * scalar * b).alias("cross")
    )


def als(
    ratings: DataFrame,
    shapes: DataFrame,
    rank: int = 10,
    iterations: int = 5,
    reg: float = 0.01,
    init: str = "ones",
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Alternating least squares over the dense-with-zeros matrix: ``(u, v, trace)``.

    Each iteration updates all rows with the current ``V`` (Gram
    ``V'V + reg*m*I``), then all columns with the new ``U`` (Gram
    ``U'U + reg*n*I``); ``trace`` holds ``(file, iteration, rmse)`` with
    :func:`rmse_dense`.  ``init='ones'`` uses the exact constant-vector
    form; ``init='asymmetric'`` starts ``V`` from :func:`asymmetric_factors`
    and solves the general f x f systems.
    """
    spark = ratings.sparkSession
    state_dir = _state(spark, state_dir, "als")
    cells = _store_ratings(spark, ratings, state_dir)
    shape = shapes.select("file", "n_rows", "n_cols")
    # The declared ids of both sides are expanded once and stored; every
    # update reads them instead of regenerating the ranges.
    rows = workspace.stored_once(declared_ids(shape, "n_rows").join(shape, "file"), f"{state_dir}/rows")
    cols = workspace.stored_once(declared_ids(shape, "n_cols").join(shape, "file"), f"{state_dir}/cols")
    if init == "ones":
        ones = F.array_repeat(F.lit(1.0), rank)
        v0 = cols.select("file", "id", ones.alias("features"))
    elif init == "asymmetric":
        v0 = asymmetric_factors(shape, rank)
    else:
        raise ValueError(f"unknown init {init!r}; use 'ones' or 'asymmetric'")
    u0 = rows.select("file", "id", F.array_repeat(F.lit(1.0), rank).alias("features"))

    problems = shape.count()

    def updated(ratings: DataFrame, fixed: DataFrame, targets: DataFrame, n_fixed: str) -> DataFrame:
        if init == "ones":
            return _scalar_update(ratings, fixed, targets, rank, reg, n_fixed, problems)
        return als_update(ratings, fixed, targets, rank, reg, problems, cross=True)

    done = _iterate(
        spark, state_dir, iterations, (u0, v0),
        lambda u, v: updated(cells, v, rows, "n_cols"),
        lambda u, v: updated(_swap(cells), u, cols, "n_rows"),
    )
    # SSE = sum R^2 - 2 sum R (u_i . v_j) + sum (u_i . v_j)^2: the second sum lies with the columns, the third in the Gram matrices.
    # From all ones, all components stay equal, so one entry of a Gram matrix tells the others.
    known_rank = 1 if init == "ones" else rank
    of = ["file", "iteration"]
    rows_then, columns_then = (_union_iterations(list(side)) for side in zip(*done, strict=True))
    left = rows_then.groupBy(*of).agg(*gram_entries(rows_then, known_rank)).alias("u")
    right = columns_then.groupBy(*of).agg(*gram_entries(columns_then, known_rank), F.sum("cross").alias("_cross")).alias("v")
    square = F.lit(float(rank / known_rank) ** 2) * _model_square(known_rank)
    errors = left.join(right, of).select(*of, (square - 2 * F.col("_cross")).alias("_rest"))
    squares = cells.groupBy("file").agg(F.sum(F.col("v") * F.col("v")).alias("_r2"))
    known = shape.join(squares, "file", "left")
    sse = F.greatest(F.coalesce("_r2", F.lit(0.0)) + F.col("_rest"), F.lit(0.0))
    trace = errors.join(known, "file").select(
        "file", "iteration", F.sqrt(sse / (F.col("n_rows") * F.col("n_cols")).cast("double")).alias("rmse")
    )
    u, v = done[-1]
    return u.select("file", "id", "features"), v.select("file", "id", "features"), trace
