"""Jobs over the rating event log (``ratings``) with ``members`` and ``films``.

The log is cleaned into one current rating per (member, film) cell; the
member-by-film matrix built from it feeds the similarity search, the
co-occurrence and affinity products, the factorizations and the holdout
evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minekit import workspace
from minekit.operators import factorization as fz
from minekit.operators import matrix as mx
from minekit.operators import ratings as rt
from minekit.operators import recommend
from minekit.operators import similarity as sim
from minekit.sources.tables import load_table

# What the jobs of this module read; their stored state is void when one of these changes.
TABLES = ["ratings", "members", "films"]
CURRENT = ["member_id", "film_id", "stars", "rated_at", "rating_id", "n_events"]
# Cells rated before this instant train the holdout model; later ones test it.
HOLDOUT_SPLIT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MATRIX_FILE = "ratings"


def _run_dir(spark: SparkSession, job: str, data_dir: str, **params) -> str:
    return workspace.job_dir(spark, job, TABLES, data=data_dir, **params)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings").select(
        "rating_id", "member_id", "film_id", "stars", "rated_at", "ingested_at"
    )


def _stored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table, computed once per run key and read back."""
    path = f"{_run_dir(spark, 'ratings_current', data_dir)}/current"
    if not workspace.is_complete(spark, path):
        workspace.write_table(rt.current_ratings(_events(spark, data_dir)), path)
    return spark.read.parquet(path)


def ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (member, film): the winning event and the number of distinct events.

    The table is written (``current``) and returned from storage.
    """
    return _stored_current(spark, data_dir).select(*CURRENT)


def ratings_upsert(spark: SparkSession, data_dir: str, days_per_merge: int = 92) -> DataFrame:
    """Merge the log's daily batches (by UTC day of ``ingested_at``) into a stored table.

    Each merge applies the pending days in ascending order, up to
    ``days_per_merge`` at a time (merging consecutive batches together
    equals merging them one by one, because the winner rule is an
    associative maximum and events are counted by their ids).  Every version of the table
    is written together with the list of days merged into it; a rerun
    starts from the newest complete version and skips merged days, so
    re-applying a batch changes nothing.
    """
    root = workspace.following_dir(spark, "ratings_upsert", f"{data_dir.rstrip('/')}/ratings.parquet")
    return upsert_daily_batches(_events(spark, data_dir), root, days_per_merge).select(*CURRENT)


def upsert_daily_batches(events: DataFrame, root: str, days_per_merge: int = 92) -> DataFrame:
    """Bring the table kept under ``root`` up to date with the log ``events``.

    Days are UTC days of ``ingested_at``, whatever the session's time zone.  New days are merged in groups.  A merged day that has
    more rows than before is merged again: the table knows the events it has counted by their ids.

    Layout: ``root/v=<n>/table`` and ``root/v=<n>/days`` (each merged day with its rows);
    version ``n`` is complete when both were written.  Its table has the cells of its own group of days and those of some versions
    before it (see :func:`minekit.workspace.versions_up_to`), so that a merge does not write all cells anew.  Returns all cells.
    """
    spark = events.sparkSession
    day = F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int")
    events = events.withColumn("_day", day)
    versions = [
        n
        for n in workspace.numbered_dirs_any(spark, root, "v=")
        if workspace.is_complete(spark, f"{root}/v={n}/table") and workspace.is_complete(spark, f"{root}/v={n}/days")
    ]
    version = versions[-1] if versions else 0
    merged = {r["day"]: r["rows"] for r in spark.read.parquet(f"{root}/v={version}/days").collect()} if versions else {}
    # One row per day reaches the driver.
    counts = {r["_day"]: r["count"] for r in events.groupBy("_day").count().collect()}
    pending = sorted(d for d in counts if d is not None and counts[d] != merged.get(d))

    def tables(numbers: list[int]) -> list[DataFrame]:
        return [spark.read.parquet(f"{root}/v={n}/table") for n in numbers]

    for start in range(0, len(pending), days_per_merge):
        group = pending[start : start + days_per_merge]
        lo, hi = (dt.datetime.fromtimestamp(d * 86_400, dt.timezone.utc) for d in (group[0], group[-1] + 1))
        batch = events.where((F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi)) & F.col("_day").isin(group))
        merged |= {d: counts[d] for d in group}
        version += 1
        current = rt.current_ratings(batch.drop("_day"), with_ids=True)
        earlier = tables(workspace.versions_merged_into(version))
        workspace.write_table(rt.merge_current(current, *earlier) if earlier else current, f"{root}/v={version}/table")
        workspace.write_table(spark.createDataFrame(sorted(merged.items()), "day int, rows long"), f"{root}/v={version}/days")
    if not version:
        return rt.current_ratings(events.drop("_day").limit(0))
    return rt.merge_current(*tables(workspace.versions_up_to(version))).drop("rating_ids")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(i, j, v, member_id)``: the 1-based member-by-film matrix of current ratings."""
    path = f"{_run_dir(spark, 'rating_matrix', data_dir)}/matrix"
    if not workspace.is_complete(spark, path):
        members = load_table(spark, data_dir, "members")
        films = load_table(spark, data_dir, "films")
        workspace.write_table(rt.rating_matrix(_stored_current(spark, data_dir), members, films), path)
    return spark.read.parquet(path)


def _matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, n_rows, n_cols)``: member count by largest film id, as a one-row manifest."""
    n = load_table(spark, data_dir, "members").agg(F.count("*").alias("n_rows"))
    m = load_table(spark, data_dir, "films").agg(F.max("film_id").alias("n_cols"))
    return n.crossJoin(m).select(F.lit(MATRIX_FILE).alias("file"), "n_rows", "n_cols")


def member_watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, items)``: each member's distinct rated films (stars not null) as text."""
    cur = _stored_current(spark, data_dir).where(F.col("stars").isNotNull())
    return cur.groupBy(F.col("member_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.col("film_id").cast("string"))).alias("items")
    )


def similar_members_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, neighbors)``: banded search over members' rated-film sets; the table is written."""
    path = f"{_run_dir(spark, 'similar_members_from_ratings', data_dir)}/neighbors"
    if not workspace.is_complete(spark, path):
        found = sim.similar_sets(member_watch_sets(spark, data_dir), 20, 5, 5, "mod100")
        workspace.write_table(found, path)
    return spark.read.parquet(path)


def film_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(film_a, film_b, members)`` = ``X'X`` of the member-by-film incidence matrix.

    A sparse product whose shared index is the member: both orders and the
    diagonal are included.
    """
    cells = rating_matrix(spark, data_dir)
    xt = cells.select(F.col("j").alias("i"), F.col("i").alias("j"), F.lit(1).cast("bigint").alias("v"))
    x = cells.select("i", "j", F.lit(1).cast("bigint").alias("v"))
    product = mx.matmul(xt, x)
    return product.select(F.col("i").alias("film_a"), F.col("j").alias("film_b"), F.col("v").alias("members"))


def member_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(member_id, genre, stars_sum, n_films)``: rating matrix times film-genre incidence."""
    cells = rating_matrix(spark, data_dir)
    genres = load_table(spark, data_dir, "films").select(
        "film_id", F.explode(F.array_distinct("genres")).alias("genre")
    )
    joined = cells.join(genres, cells["j"] == genres["film_id"])
    return joined.groupBy("member_id", "genre").agg(
        F.sum("v").alias("stars_sum"), F.count("*").alias("n_films")
    )


def _matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix(spark, data_dir).select(F.lit(MATRIX_FILE).alias("file"), "i", "j", "v")


def ratings_als_trace(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5) -> DataFrame:
    """``(iteration, rmse)`` of ALS over the whole member-by-film matrix, missing cells 0.

    The final factors are kept as tables in the job folder.
    """
    run = _run_dir(spark, "ratings_als_trace", data_dir, rank=rank, iterations=iterations)
    _, _, trace = fz.als(_matrix_cells(spark, data_dir), _matrix_shape(spark, data_dir), rank, iterations, state_dir=run)
    return trace.select("iteration", "rmse")


def ratings_uv_trace(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5) -> DataFrame:
    """``(iteration, rmse)`` of UV decomposition over the nonzero current ratings."""
    run = _run_dir(spark, "ratings_uv_trace", data_dir, rank=rank, iterations=iterations)
    _, _, trace = fz.uv_decompose(
        _matrix_cells(spark, data_dir), _matrix_shape(spark, data_dir), rank, iterations, state_dir=run
    )
    return trace.select("iteration", "rmse")


# ----------------------------------------------------------------------------
# Holdout evaluation and recommendations


def fit_biases(train: DataFrame, reg: float = 5.0, sweeps: int = 4) -> tuple[float, DataFrame, DataFrame]:
    """A baseline-predictor model ``mu + b_member + b_film`` fitted by alternating sweeps.

    ``train`` holds ``(member_id, film_id, stars)``.  Each sweep is two
    grouped aggregates of the residuals (regularized means), so the fit
    scales with the number of cells.  Returns ``(mu, member_bias, film_bias)``.
    """
    mu = float(train.agg(F.avg(F.col("stars").cast("double"))).first()[0])
    r = train.select("member_id", "film_id", (F.col("stars").cast("double") - F.lit(mu)).alias("_r"))
    spark = train.sparkSession
    bu = spark.createDataFrame([], "member_id bigint, b_member double")
    bf = spark.createDataFrame([], "film_id bigint, b_film double")
    for _ in range(sweeps):
        withu = r.join(bu, "member_id", "left").withColumn("b_member", F.coalesce("b_member", F.lit(0.0)))
        bf = withu.groupBy("film_id").agg(
            (F.sum(F.col("_r") - F.col("b_member")) / (F.count("*") + F.lit(reg))).alias("b_film")
        )
        bf = bf.checkpoint(eager=True)
        withf = r.join(bf, "film_id", "left").withColumn("b_film", F.coalesce("b_film", F.lit(0.0)))
        bu = withf.groupBy("member_id").agg(
            (F.sum(F.col("_r") - F.col("b_film")) / (F.count("*") + F.lit(reg))).alias("b_member")
        ).checkpoint(eager=True)
    return mu, bu, bf


def _predict_biases(cells: DataFrame, mu: float, bu: DataFrame, bf: DataFrame) -> DataFrame:
    return (
        cells.join(bu, "member_id", "left")
        .join(bf, "film_id", "left")
        .withColumn(
            "prediction",
            F.lit(mu) + F.coalesce("b_member", F.lit(0.0)) + F.coalesce("b_film", F.lit(0.0)),
        )
    )


def _known_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _stored_current(spark, data_dir).where(F.col("stars").isNotNull())
    members = load_table(spark, data_dir, "members").select("member_id")
    films = load_table(spark, data_dir, "films").select("film_id")
    return cur.join(members, "member_id", "left_semi").join(films, "film_id", "left_semi")


def ratings_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_train, n_test, baseline_rmse, test_rmse)`` of a model trained before 2026.

    Cells rated before 2026-01-01 UTC train a regularized baseline-predictor
    model (global mean plus member and film biases); later cells test it
    against predicting the training mean.  The model's parameters are saved
    as tables in the job folder.  No test cell reaches the fit.
    """
    run = _run_dir(spark, "ratings_model_holdout", data_dir)
    cells = _known_cells(spark, data_dir).select("member_id", "film_id", "stars", "rated_at")
    split = F.lit(HOLDOUT_SPLIT)
    train = cells.where(F.col("rated_at") < split)
    test = cells.where(F.col("rated_at") >= split)
    mu, bu, bf = fit_biases(train)
    workspace.write_table(bu, f"{run}/model/member_bias")
    workspace.write_table(bf, f"{run}/model/film_bias")
    spark.createDataFrame([(mu,)], "mu double").write.mode("overwrite").parquet(f"{run}/model/global_mean")
    scored = _predict_biases(test, mu, bu, bf)
    stars = F.col("stars").cast("double")
    test_stats = scored.agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg((stars - F.lit(mu)) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((stars - F.col("prediction")) ** 2)).alias("test_rmse"),
    )
    n_train = train.agg(F.count("*").alias("n_train"))
    return n_train.crossJoin(test_stats).select("n_train", "n_test", "baseline_rmse", "test_rmse")


def top_n_recommendations(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 6, iterations: int = 5) -> DataFrame:
    """``(member_id, rank, film_id, score)``: each member's ``n`` best unrated films.

    ALS over all current ratings, unrated cells as zeros, gives members and films their factors; a
    film's score for a member is their dot product.  A member without ratings counts as the average member.
    """
    run = _run_dir(spark, "top_n_recommendations", data_dir, rank=rank, iterations=iterations)
    u, v, _ = fz.als(
        _matrix_cells(spark, data_dir), _matrix_shape(spark, data_dir), rank, iterations, init="asymmetric", state_dir=run
    )
    rated = rating_matrix(spark, data_dir).select(F.col("member_id").alias("user"), F.col("j").alias("item"))
    numbers = rt.number_members(load_table(spark, data_dir, "members"))
    average = u.agg(F.array(*(F.avg(F.get("features", F.lit(p))) for p in range(rank))).alias("_average"))
    unrated = F.forall("features", lambda x: x == 0)
    members = (
        u.join(numbers, F.col("id") == F.col("i")).crossJoin(F.broadcast(average))
        .select(F.col("member_id").alias("id"), F.when(unrated, F.col("_average")).otherwise(F.col("features")).alias("features"))
    )
    found = recommend.best_unseen(members, _film_factors(spark, data_dir, v), rated, n)
    return found.select(F.col("user").alias("member_id"), "rank", F.col("item").alias("film_id"), "score")


def _film_factors(spark: SparkSession, data_dir: str, v: DataFrame) -> DataFrame:
    """``(id, features)`` of the columns that are films."""
    films = load_table(spark, data_dir, "films").select(F.col("film_id").alias("id")).distinct()
    return v.select("id", "features").join(films, "id", "left_semi")


def _before_and_after(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current ratings of the events before HOLDOUT_SPLIT and of those from it on, and the earlier ones as a matrix.

    Both are judged apart, so no later event changes an earlier cell.
    """
    events = _events(spark, data_dir)
    members, films = (load_table(spark, data_dir, t) for t in ("members", "films"))

    def known(part: DataFrame, name: str) -> DataFrame:
        cells = rt.current_ratings(part).where(F.col("stars").isNotNull()).select("member_id", "film_id", "stars")
        cells = cells.join(members.select("member_id"), "member_id", "left_semi").join(films.select("film_id"), "film_id", "left_semi")
        return workspace.stored_once(cells, f"{run}/{name}")

    earlier = known(events.where(F.col("rated_at") < F.lit(HOLDOUT_SPLIT)), "earlier")
    later = known(events.where(F.col("rated_at") >= F.lit(HOLDOUT_SPLIT)), "later")
    return earlier, later, workspace.stored_once(rt.rating_matrix(earlier, members, films), f"{run}/matrix")


def _as_problem(matrix: DataFrame) -> DataFrame:
    return matrix.select(F.lit(MATRIX_FILE).alias("file"), "i", "j", "v")


def recommendation_precision(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``(model, members, recommended, precision)``: which model best foretells what members rate later.

    Models learn from ratings before 2026 and recommend ``n`` films to each member who rated
    before and has a new film after; precision is the share of recommendations that
    the member then rated.  Compared are a film's popularity, UV decomposition and ALS, both of rank 2.
    """
    run = _run_dir(spark, "recommendation_precision", data_dir)
    earlier, later, matrix = _before_and_after(spark, data_dir, run)
    cells, shape = _as_problem(matrix), _matrix_shape(spark, data_dir)
    relevant = later.join(earlier, ["member_id", "film_id"], "left_anti").select(F.col("member_id").alias("user"), F.col("film_id").alias("item"))
    members = matrix.select("member_id", "i").distinct().join(relevant.select(F.col("user").alias("member_id")), "member_id", "left_semi")
    members = workspace.stored_once(members, f"{run}/members")
    seen = earlier.select(F.col("member_id").alias("user"), F.col("film_id").alias("item"))

    one = F.array(F.lit(1.0))
    films = load_table(spark, data_dir, "films").select(F.col("film_id").alias("id")).distinct()
    counts = earlier.groupBy(F.col("film_id").alias("id")).agg(F.count("*").alias("_n"))
    popular = films.join(counts, "id", "left").select("id", F.array(F.coalesce("_n", F.lit(0)).cast("double")).alias("features"))
    models = {"popularity": (members.select(F.col("member_id").alias("id"), one.alias("features")), popular)}
    uv = fz.uv_decompose(cells, shape, 2, 5, state_dir=f"{run}/uv")
    als = fz.als(cells, shape, 2, 5, init="asymmetric", state_dir=f"{run}/als")
    for name, (u, v, _) in {"uv": uv, "als": als}.items():
        users = u.join(members, F.col("id") == F.col("i")).select(F.col("member_id").alias("id"), "features")
        models[name] = (users, _film_factors(spark, data_dir, v))

    total = members.agg(F.count("*").alias("members"))
    rows = []
    for name, (users, items) in models.items():
        found = recommend.best_unseen(users, items, seen, n).join(relevant.withColumn("_hit", F.lit(1.0)), ["user", "item"], "left")
        scored = found.agg(F.count("*").alias("recommended"), F.avg(F.coalesce("_hit", F.lit(0.0))).alias("precision"))
        rows.append(total.crossJoin(scored).select(F.lit(name).alias("model"), "members", "recommended", "precision"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def uv_rank_selection(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """``(rank, train_rmse, n_test, test_rmse, chosen)``: which rank of the UV decomposition errs least on later ratings.

    Each rank is trained on the ratings before 2026 and tested on later nonzero ratings of new
    cells whose member and film both have a nonzero earlier one.
    """
    run = _run_dir(spark, "uv_rank_selection", data_dir)
    earlier, later, matrix = _before_and_after(spark, data_dir, run)
    cells, shape = _as_problem(matrix), _matrix_shape(spark, data_dir)
    rated = matrix.where("v <> 0")
    test = later.where("stars <> 0").join(earlier, ["member_id", "film_id"], "left_anti")
    test = test.join(rated.select("member_id", "i").distinct(), "member_id").withColumnRenamed("film_id", "j").join(rated, "j", "left_semi")
    test = test.select(F.lit(MATRIX_FILE).alias("file"), "i", "j", F.col("stars").cast("double").alias("v"))
    test = workspace.stored_once(test, f"{run}/test")
    rows = []
    for rank in ranks:
        u, v, trace = fz.uv_decompose(cells, shape, rank, 5, state_dir=f"{run}/rank-{rank}")
        trained = trace.agg(F.max_by("rmse", "iteration").alias("train_rmse"))
        error = F.col("v") - F.col("prediction")
        tested = test.join(fz.predict(test, u, v), ["file", "i", "j"]).agg(
            F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("test_rmse")
        )
        rows.append(trained.crossJoin(tested).select(F.lit(rank).alias("rank"), "train_rmse", "n_test", "test_rmse"))
    both = rows[0]
    for row in rows[1:]:
        both = both.unionByName(row)
    best = both.where("test_rmse is not null").agg(F.min(F.struct("test_rmse", "rank"))["rank"].alias("_best"))
    return both.crossJoin(best).withColumn("chosen", F.coalesce(F.col("rank") == F.col("_best"), F.lit(False))).drop("_best")


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, tables as views by name).

CURRENT_RATINGS_SQL = """
WITH events AS (
  SELECT DISTINCT rating_id, member_id, film_id, stars, rated_at, ingested_at FROM ratings
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY member_id, film_id
                            ORDER BY rated_at DESC, ingested_at DESC, rating_id DESC) AS pos,
         count(*) OVER (PARTITION BY member_id, film_id) AS n_events
  FROM events
)
SELECT member_id, film_id, stars, rated_at, rating_id, n_events FROM ranked WHERE pos = 1
"""

RATING_MATRIX_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL}),
numbered AS (SELECT member_id, row_number() OVER (ORDER BY member_id) AS i FROM members)
SELECT n.i AS i, c.film_id AS j, CAST(c.stars AS DOUBLE) AS v, c.member_id AS member_id
FROM cur c JOIN numbered n ON c.member_id = n.member_id
WHERE c.stars IS NOT NULL AND c.film_id IN (SELECT film_id FROM films)
"""

MEMBER_WATCH_SETS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT member_id AS id, list_sort(list_distinct(list(CAST(film_id AS VARCHAR)))) AS items
FROM cur WHERE stars IS NOT NULL
GROUP BY member_id
"""

FILM_COOCCURRENCE_SQL = f"""
WITH x AS (SELECT i, j FROM ({RATING_MATRIX_SQL}))
SELECT a.j AS film_a, b.j AS film_b, count(*) AS members
FROM x a JOIN x b ON a.i = b.i
GROUP BY a.j, b.j
"""

MEMBER_GENRE_AFFINITY_SQL = f"""
WITH x AS ({RATING_MATRIX_SQL}),
g AS (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films)
SELECT x.member_id AS member_id, g.genre AS genre, sum(x.v) AS stars_sum, count(*) AS n_films
FROM x JOIN g ON x.j = g.film_id
WHERE g.genre IS NOT NULL
GROUP BY x.member_id, g.genre
"""
