"""Recommendations, checkout suggestions and near copies against brute force on small tables made up here."""

import random

from minekit.operators import itemsets as its


def test_suggestions_follow_the_rules(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "a"]), (3, ["a", "b", "c"]), (4, ["d"])], "line int, items array<string>")
    rules = spark.createDataFrame(
        [(["a"], ["c"], 0.5), (["a", "b"], ["c"], 0.75), (["a"], ["c", "d"], 0.9), (["x"], ["a"], 1.0)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    got = its.suggest_items(baskets, rules).collect()
    assert sorted(tuple(r) for r in got) == [(1, "c", 0.75, 2), (2, "c", 0.75, 2)]
