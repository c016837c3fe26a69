"""Jobs over the order tables at the smallest size, against values worked out apart from this library."""

import pytest

from minekit.plans import orders, rentals


def test_similar_customers(spark, data_root):
    rows = orders.customer_similar_sets(spark, f"{data_root}/sf0.001").collect()
    assert (len(rows), len({r[0] for r in rows})) == (164, 76)


def test_order_ratings_trace(spark, data_root):
    rows = orders.customer_part_uv_trace(spark, f"{data_root}/sf0.001").orderBy("iteration").collect()
    assert [r.rmse for r in rows] == pytest.approx([1.372655, 1.370260, 1.367282], abs=1e-6)


def test_model_beats_the_mean_on_later_ratings(spark, data_root):
    row = rentals.ratings_model_holdout(spark, f"{data_root}/sf0.001").first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.test_rmse <= 0.95 * row.baseline_rmse
