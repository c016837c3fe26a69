"""Periodic runs against a plain search."""

import random

import numpy as np
import pytest

from minekit.llm import periodic_runs


def plain_runs(words, least_length, least_exponent):
    found = {}
    for p in range(1, len(words) // least_exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(least_length, least_exponent * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(200):
        block = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 10))]
        words += (block * rng.randrange(1, 14))[: rng.randrange(1, 99)]
    return words


@pytest.mark.parametrize(("least_length", "least_exponent"), [(24, 3), (6, 2), (1, 2), (30, 5)])
def test_runs_equal_a_plain_search(monkeypatch, least_length, least_exponent):
    rng = random.Random(7)
    for trial in range(150):
        if trial == 75:  # the same in many parts, with runs remembered from part to part
            monkeypatch.setattr(periodic_runs, "LONG_RUN", 5)
            monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", 20)
        texts = [made_up_words(rng) for _ in range(rng.randrange(1, 6))]
        words, sizes = np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts])
        want = [[i, *run] for i, t in enumerate(texts) for run in plain_runs(t, least_length, least_exponent)]
        assert periodic_runs.find_runs(words, sizes, least_length, least_exponent).tolist() == want


def test_texts_collapse_to_the_first_period(spark):
    rows = [(1, "so " + "a b\tc " * 10 + "end", "x"), (2, None, "x"), (3, " \n", "x"), (4, "one  two ", "x"), (None, "la " * 30, "x"), (1, "é " * 24, "x")]
    rows.append((5, "z " * 300_000 + "y", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r["doc_id"], r["collapsed"]): [tuple(run) for run in r["runs"]] for r in periodic_runs.periodic_runs(docs).collect()}
    assert found == {
        (1, "so a b c end"): [(1, 30, 3)], (2, ""): [], (3, ""): [], (4, "one two"): [], (None, "la"): [(0, 30, 1)],
        (1, "é"): [(0, 24, 1)], (5, "z y"): [(0, 300_000, 1)],
    }
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
