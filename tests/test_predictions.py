"""Predictions, and jobs that rank or compare models, on small made-up tables."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from minekit.operators import factorization as fz
from minekit.plans import feeds, rentals

T0 = dt.datetime(2024, 1, 1)


def factors(spark, sides):
    rows = [(f, i, x.tolist()) for f, m in sides.items() for i, x in enumerate(m, 1)]
    return spark.createDataFrame(rows, "file string, id long, features array<double>")


def test_predictions_of_stored_and_of_all_cells(spark):
    rng = np.random.default_rng(2)
    u, v = ({f: rng.normal(size=(n, 3)) for f, n in sizes} for sizes in ((("a", 7), ("b", 2)), (("a", 4), ("b", 5))))
    want = {(f, i + 1, j + 1): u[f][i] @ v[f][j] for f in "ab" for i in range(len(u[f])) for j in range(len(v[f]))}
    uu, vv = factors(spark, u), factors(spark, v)
    for found in (fz.predict_all(uu, vv), fz.predict_all(uu, vv, blocks=3)):
        assert {tuple(r)[:3]: r["prediction"] for r in found.collect()} == pytest.approx(want)
    cells = [("a", 1, 2), ("a", 7, 4), ("b", 2, 5), ("b", 3, 1), ("c", 1, 1)]  # the last two have no factors
    found = fz.predict(spark.createDataFrame(cells, "file string, i long, j long"), uu, vv)
    assert {tuple(r)[:3]: r["prediction"] for r in found.collect()} == pytest.approx({c: want[c] for c in cells[:3]})


@pytest.fixture()
def rental_tables(spark, scratch):
    """Ratings of 12 members for 9 films, each member by its own taste; made up."""
    rng = np.random.default_rng(5)
    rows = []
    for member, film in itertools.product(range(12), range(1, 10)):
        if rng.random() < 0.7:
            stars = 5 if (member + film) % 2 else 1 + int(rng.integers(2))
            at = T0 + dt.timedelta(days=int(rng.integers(900)))
            rows.append((len(rows), 100 + member, film, stars, at, at, "tv"))
    schema = "rating_id long, member_id long, film_id long, stars int, rated_at timestamp, ingested_at timestamp, client string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(100 + m, f"U{100 + m}") for m in range(12)], "member_id long, handle string").write.parquet(f"{scratch}/members.parquet")
    spark.createDataFrame([(f, f"film {f}", ["x"]) for f in range(1, 10)], "film_id long, title string, genres array<string>").write.parquet(f"{scratch}/films.parquet")
    return scratch, rows


def rating_matrix(rows):
    found = np.zeros((12, 9))
    for _, member, film, stars, *_ in rows:
        found[member - 100, film - 1] = stars
    return found


def test_uv_trace_of_the_rating_log(spark, rental_tables):
    folder, rows = rental_tables
    matrix = rating_matrix(rows)
    trace = sorted(map(tuple, rentals.ratings_uv_trace(spark, folder).select("iteration", "rmse").collect()))
    iterations = len(trace)
    rank = fz_rank(rentals.ratings_uv_trace)
    u, v = np.ones((12, rank)), np.ones((9, rank))
    want = []
    for _ in range(iterations):
        for target, fixed, cells in ((u, v, matrix), (v, u, matrix.T)):
            for i, row in enumerate(cells):
                seen = row != 0
                if seen.any():
                    gram, b = fixed[seen].T @ fixed[seen], row[seen] @ fixed[seen]
                    for p in range(rank):
                        target[i, p] = (b[p] - gram[p] @ target[i] + gram[p, p] * target[i, p]) / gram[p, p]
        error = (matrix - u @ v.T)[matrix != 0]
        want.append(math.sqrt((error**2).sum() / len(rows)))
    assert [r for _, r in trace] == pytest.approx(want)


def test_als_trace_of_the_rating_log(spark, rental_tables):
    folder, rows = rental_tables
    matrix = rating_matrix(rows)
    trace = sorted(map(tuple, rentals.ratings_als_trace(spark, folder).select("iteration", "rmse").collect()))
    rank = fz_rank(rentals.ratings_als_trace)
    v, want = np.ones(9), []  # in exact arithmetic all components of a factor stay equal
    for _ in trace:
        u = matrix @ v / (rank * v @ v + 0.01 * 9)
        v = matrix.T @ u / (rank * u @ u + 0.01 * 12)
        want.append(math.sqrt(((matrix - rank * np.outer(u, v)) ** 2).mean()))
    assert [r for _, r in trace] == pytest.approx(want)


def fz_rank(job):
    return job.__defaults__[0]


def test_recommended_films_are_unrated_and_ranked(spark, rental_tables):
    folder, rows = rental_tables
    found = rentals.top_n_recommendations(spark, folder).collect()
    rated = {(member, film) for _, member, film, *_ in rows}
    assert found and not rated & {(r["member_id"], r["film_id"]) for r in found}
    for _, part in itertools.groupby(sorted(found, key=lambda r: (r["member_id"], r["rank"])), lambda r: r["member_id"]):
        part = list(part)
        assert [r["rank"] for r in part] == list(range(1, len(part) + 1))
    assert feeds.TABLES
