"""Frequent itemsets: worked example, threshold rules, brute force, resumption."""

import itertools
import math
import random

import pytest

from minekit.operators import itemsets as its
from minekit.sources.lines import read_baskets

LINES = ["1,2,3", "1,2,10", "1,2,3,10", "2,3", "1,2,3,3", "10", "1,10", "2,4"]
EXPECTED = {
    ("1",): 5, ("1", "10"): 3, ("1", "2"): 4, ("1", "2", "3"): 3, ("1", "3"): 3,
    ("10",): 4, ("2",): 6, ("2", "3"): 4, ("3",): 4,
}


def baskets_of(spark, lines, files=None):
    files = files or ["f"] * len(lines)
    rows = [(files[n], n + 1, line) for n, line in enumerate(lines)]
    return read_baskets(spark.createDataFrame(rows, "file string, line_no bigint, line string"))


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def brute_force(lines, s):
    baskets = [set(line.split(",")) for line in lines]
    t = math.ceil(s * len(baskets))
    items = sorted(set().union(*baskets))
    found = {}
    for size in range(1, len(items) + 1):
        level = {}
        for combo in itertools.combinations(items, size):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= t and n >= 1:
                level[combo] = n
        if not level:
            break
        found.update(level)
    return found


@pytest.mark.parametrize("method", ["son", "fpgrowth"])
def test_worked_example(spark, method):
    got = as_dict(its.frequent_itemsets(baskets_of(spark, LINES), 0.375, method=method))
    assert got == EXPECTED


def test_apriori_sizes_and_higher_support(spark):
    got = its.apriori(baskets_of(spark, LINES), 0.5).collect()
    assert {tuple(r["items"]): (r["size"], r["support"]) for r in got} == {
        k: (len(k), v) for k, v in EXPECTED.items() if v >= 4
    }


def test_son_candidates_per_file_chunk(spark):
    files = ["a"] * 4 + ["b"] * 4
    got = {tuple(r["items"]) for r in its.son_candidates(baskets_of(spark, LINES, files), 0.375, "file").collect()}
    assert got == set(EXPECTED) | {("10", "2"), ("1", "10", "2")}


def test_threshold_is_ceil_in_doubles(spark):
    # 0.07 * 100 is 7.000000000000001 in doubles, so 7 baskets are not enough.
    lines = ["x"] * 7 + ["y"] * 8 + ["z"] * 85
    got = as_dict(its.frequent_itemsets(baskets_of(spark, lines), 0.07, method="son"))
    assert ("x",) not in got and got[("y",)] == 8


def test_items_are_exact_text_and_blank_lines_count(spark):
    lines = ["a, b", "a,b", "", "a,b", " b"]
    got = as_dict(its.frequent_itemsets(baskets_of(spark, lines), 0.2, method="son"))
    assert got[("",)] == 1 and got[(" b",)] == 2 and got[("b",)] == 2 and got[("a",)] == 3


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_all_methods_agree_with_brute_force(spark, seed):
    rng = random.Random(seed)
    universe = [str(x) for x in range(12)] + ["popcorn", "Popcorn"]
    lines = [",".join(rng.sample(universe, rng.randint(1, 6))) for _ in range(60)]
    files = [f"f{n % 3}" for n in range(60)]
    expected = brute_force(lines, 0.1)
    b = baskets_of(spark, lines, files)
    assert as_dict(its.frequent_itemsets(b, 0.1, method="son")) == expected
    assert as_dict(its.frequent_itemsets(b, 0.1, method="son", chunk="file")) == expected
    assert as_dict(its.frequent_itemsets(b, 0.1, method="fpgrowth")) == expected
    assert {tuple(r["items"]): r["support"] for r in its.apriori(b, 0.1).collect()} == expected


def test_candidates_are_unions_with_exactly_k_items(spark):
    frequent = spark.createDataFrame([(["a", "c"],), (["b", "c"],), (["d", "e"],)], "items array<string>")
    got = {tuple(r["items"]) for r in its.candidate_itemsets(frequent, 3).collect()}
    assert got == {("a", "b", "c")}


def test_count_support_skips_absent_candidates(spark):
    cands = spark.createDataFrame([(["1", "2"],), (["3", "4"],)], "items array<string>")
    got = as_dict(its.count_support(baskets_of(spark, LINES), cands))
    assert got == {("1", "2"): 4}


def test_apriori_resumes_from_stored_levels(spark, scratch):
    b = baskets_of(spark, LINES)
    first = as_dict(its.apriori(b, 0.375, state_dir=f"{scratch}/levels").select("items", "support"))
    again = as_dict(its.apriori(b, 0.375, state_dir=f"{scratch}/levels").select("items", "support"))
    assert first == again == EXPECTED


def test_association_rules(spark):
    frequent = its.frequent_itemsets(baskets_of(spark, LINES), 0.375, method="son")
    rules = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], round(r["confidence"], 6), round(r["lift"], 6))
        for r in its.association_rules(frequent, len(LINES), 0.75).collect()
    }
    assert rules[(("3",), ("2",))] == (4, 1.0, round(8 / 6, 6))
    assert rules[(("1", "3"), ("2",))] == (3, 1.0, round(8 / 6, 6))
    assert all(conf >= 0.75 for _, conf, _ in rules.values())
