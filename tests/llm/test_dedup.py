"""Exact and near duplicates against brute force, on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from minekit.llm import exact_dedup, near_dedup, skew
from minekit.llm.components import components

SCHEMA = "doc_id long, text string, lang string, _row string"


def made_up_texts():
    """Copies, near copies, short, empty, null and repeated rows; a very long one too."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(60)]
        for copy in range(6):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(60)] = rng.choice(words)
            rows.append((len(rows) * 3 + base % 2, " ".join(changed), "en", "x"))
    rows += [(900, None, None, None), (901, "", "en", "x"), (902, " \t\n", "en", "x"), (903, "One", "en", "x"), (904, "one", "en", "x")]
    rows += [(905, "a b", "en", "x"), (906, "A  b ", "en", "x"), (906, "A  b ", "en", "x"), (None, "lone words here", "en", "x")]
    rows.append((907, " ".join(rng.choice(words) for _ in range(50_000)), "en", "x"))
    return rows


def shingles(text, width):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 2**63, 500, dtype=np.uint64) * np.uint64(2) for _ in range(3)]
    parts[1][:50] = parts[0][:50]
    for bits in (0, 3):
        merged = {}
        for part in parts:
            for block, data in exact_dedup.pack_filter(*np.unique(part, return_counts=True), bits):
                for value, n in zip(*exact_dedup.unpack_filter(block, data, bits), strict=True):
                    merged[int(value)] = merged.get(int(value), 0) + int(n)
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        assert merged == dict(zip(values.tolist(), counts.tolist(), strict=True))


def test_exact_copies_equal_a_plain_grouping(spark):
    rows = made_up_texts()
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(str((doc_id, min(g)[2], len(g))) for g in groups.values() for _, _, doc_id in g)
    assert sorted(str((r["doc_id"], r["keep_id"], r["group_size"])) for r in found) == want
    assert sum(r["kept"] for r in found) == len(groups)


def test_rows_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame(made_up_texts(), SCHEMA)
    # Of "a b" and twice "A  b ", exact copies differ in case; near copies do not.
    for kept, left in ((exact_dedup.without_duplicates(docs), 2), (near_dedup.without_near_duplicates(docs), 1)):
        assert kept.columns == docs.columns
        assert kept.where("doc_id in (905, 906)").count() == left


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_equal_all_pairs(spark, width):
    rows = made_up_texts()
    sets = [shingles(text, width) for _, text, *_ in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    want = []
    for n, (doc_id, *_) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if root[m] == root[n] and rows[m][0] is not None]
        want.append(str((doc_id, len(sets[n]), min(ids, default=None))))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), width)
    assert sorted(str((r["doc_id"], r["n_shingles"], r["component_id"])) for r in found.collect()) == sorted(want)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    words = [[f"{group}{n}" for n in range(60)] for group in "ab"]
    rows = [(None, " ".join(words[0] + [end])) for end in "xyz"] + [(i, " ".join(words[1] + [end])) for i, end in ((1, "x"), (1, "y"), (2, "z"))]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:2]) for r in kept) == [(0, "a0"), (1, "b0")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0


def test_components_of_a_path_a_star_and_a_pair(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 200), (5, 5)]
    found = {}
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        found.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, found.values())) == [list(range(41)), list(range(100, 140)), [200, 201]]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_splits_hot_keys_without_changing_the_result(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    many = spark.range(500).selectExpr("id", "case when id % 3 = 0 then 7 when id % 7 = 0 then null else id % 20 end k")
    one = spark.range(15).selectExpr("id k", "id * 2 v")
    assert sorted(map(str, skew.join_hot(many, one, "k", "id", how).collect())) == sorted(map(str, many.join(one, "k", how).collect()))
