"""UV decomposition and ALS on the 5x4 worked example and on edge cases."""

import pytest

from minekit.operators import factorization as fz

M = [[5, 3, 0, 1], [4, 0, 0, 1], [1, 1, 0, 5], [1, 0, 2, 4], [0, 1, 5, 4]]


@pytest.fixture()
def problem(spark):
    cells = [("f", i + 1, j + 1, float(M[i][j]), 1) for i in range(5) for j in range(4) if M[i][j]]
    ratings = spark.createDataFrame(cells, "file string, i bigint, j bigint, v double, n_lines bigint")
    shapes = spark.createDataFrame([("f", 5, 4)], "file string, n_rows bigint, n_cols bigint")
    return ratings, shapes


def trace_of(df):
    return [round(r.rmse, 6) for r in df.orderBy("iteration").collect()]


def features(df):
    return [[round(x, 6) for x in r.features] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize(
    "rank,expected",
    [
        (1, [1.459606, 1.431466, 1.431239, 1.431218, 1.431215]),
        (2, [1.438241, 1.298384, 0.710163, 0.428667, 0.372850]),
        (3, [1.349642, 0.568360, 0.104679, 0.013535, 0.004571]),
    ],
)
def test_uv_traces(problem, rank, expected):
    _, _, trace = fz.uv_decompose(*problem, rank=rank, iterations=5)
    assert trace_of(trace) == expected


def test_uv_factors_after_one_iteration(problem):
    u, v, _ = fz.uv_decompose(*problem, rank=2, iterations=1)
    assert [x[0] for x in features(u)] == [2.0, 1.5, 1.333333, 1.333333, 2.333333]
    assert [x[1] for x in features(u)] == [1.0] * 5
    assert features(v) == [[1.274788, 0.784703], [0.356436, 0.993399], [1.476923, 0.792308], [1.071038, 1.179235]]


def test_als_from_ones_is_exact(problem):
    u, v, trace = fz.als(*problem, rank=2, iterations=5)
    assert [round(x, 4) for x in trace_of(trace)] == [1.6823, 1.6584, 1.6563, 1.6559, 1.6558]
    u1, v1, _ = fz.als(*problem, rank=2, iterations=1)
    assert [x[0] for x in features(u1)] == [1.119403, 0.621891, 0.870647, 0.870647, 1.243781]
    assert [x[0] for x in features(v1)] == [1.039147, 0.578765, 0.841841, 1.538990]
    assert all(x[0] == x[1] for x in features(u1))


def test_als_from_asymmetric_start(problem):
    _, _, trace = fz.als(*problem, rank=2, iterations=5, init="asymmetric")
    assert [round(x, 4) for x in trace_of(trace)] == [1.4339, 1.1079, 0.8753, 0.8480, 0.8461]


def test_unrated_row_keeps_uv_factor_and_gets_zero_als_vector(spark):
    cells = spark.createDataFrame([("g", 1, 1, 4.0, 1), ("g", 1, 2, 2.0, 1)], "file string, i bigint, j bigint, v double, n_lines bigint")
    shapes = spark.createDataFrame([("g", 2, 2)], "file string, n_rows bigint, n_cols bigint")
    u, _, trace = fz.uv_decompose(cells, shapes, rank=2, iterations=2)
    assert features(u)[1] == [1.0, 1.0]
    ua, _, _ = fz.als(cells, shapes, rank=2, iterations=1)
    assert features(ua)[1] == [0.0, 0.0]


def test_uv_rmse_never_rises(spark, problem):
    _, _, trace = fz.uv_decompose(*problem, rank=2, iterations=5)
    values = trace_of(trace)
    assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_rmse_observed_counts_every_input_line(spark):
    cells = spark.createDataFrame(
        [("h", 1, 1, 3.0, 2), ("h", 1, 2, 0.0, 1)], "file string, i bigint, j bigint, v double, n_lines bigint"
    )
    ones = spark.createDataFrame([("h", 1, [1.0]), ("h", 2, [1.0])], "file string, id bigint, features array<double>")
    got = fz.rmse_observed(cells, ones, ones).first().rmse
    assert got == pytest.approx(((3 - 1) ** 2 / 3) ** 0.5)


def test_ridge_gram_and_dense_rmse(spark, problem):
    ratings, shapes = problem
    v = fz.asymmetric_factors(shapes, 2)
    g = {(r.p, r.q): r.v for r in fz.ridge_gram(v, 2, 0.01).collect()}
    ys = [[1 + ((j * p) % 7) / 8 for p in (1, 2)] for j in range(1, 5)]
    assert g[(1, 2)] == pytest.approx(sum(y[0] * y[1] for y in ys))
    assert g[(2, 2)] == pytest.approx(sum(y[1] ** 2 for y in ys) + 0.04)
    rows = fz.declared_ids(shapes, "n_rows")
    u = fz.als_update(ratings, v, rows, 2, 0.01)
    dense = fz.rmse_dense(ratings, u, v, shapes, 2).first().rmse
    uu = {r.id: r.features for r in u.collect()}
    sse = sum((M[i][j] - sum(a * b for a, b in zip(uu[i + 1], ys[j]))) ** 2 for i in range(5) for j in range(4))
    assert dense == pytest.approx((sse / 20) ** 0.5)


def test_iterations_resume_from_stored_state(problem, scratch):
    _, _, first = fz.uv_decompose(*problem, rank=2, iterations=2, state_dir=f"{scratch}/uv")
    _, _, longer = fz.uv_decompose(*problem, rank=2, iterations=4, state_dir=f"{scratch}/uv")
    assert trace_of(longer)[:2] == trace_of(first)
    assert trace_of(longer) == [1.438241, 1.298384, 0.710163, 0.428667]
