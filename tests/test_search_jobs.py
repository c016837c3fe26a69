"""Search jobs against brute force, over small tables made up here."""

import random

import pytest

from minekit.plans import documents, feeds


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _jaccard(x, y):
    return len(x & y) / len(x | y)


def _best(sets, candidates, k=5):
    """The k most similar candidates of each set, ties to the smaller id."""
    found = {}
    for a in sets:
        ranked = sorted((-_jaccard(sets[a], sets[b]), b) for b in sets if b != a and candidates(a, b))
        if ranked:
            found[a] = sorted(b for _, b in ranked[:k])
    return found


def _banded(sets):
    """Banded search with the fixed hashes (3x + 13h) mod 100: 20 of them in 5 bands."""
    signatures = {i: [min((3 * x + 13 * h) % 100 for x in s) for h in range(20)] for i, s in sets.items()}

    def share_a_band(a, b):
        return any(signatures[a][r : r + 4] == signatures[b][r : r + 4] for r in range(0, 20, 4))

    return _best(sets, share_a_band)


@pytest.fixture(scope="module")
def watched():
    rng = random.Random(12)
    members = {rng.randrange(10**6): set(rng.sample(range(1, 40), rng.choice([1, 3, 5, 9]))) for _ in range(50)}
    for member in list(members)[:15]:  # households share most of their list
        members[member + 10**6] = members[member] ^ {rng.randrange(1, 40)} or {1}
    return members


@pytest.fixture()
def watch_folder(spark, scratch, watched):
    lines = [("part-0", n + 1, f"U{m}," + ",".join(map(str, sorted(films)))) for n, (m, films) in enumerate(watched.items())]
    _save(spark, scratch, "watch_lines", lines, "file string, line_no bigint, line string")
    return scratch


def test_similar_films(spark, watch_folder, watched):
    audiences = {}
    for member, films in watched.items():
        for film in films:
            audiences.setdefault(film, set()).add(member)
    got = {r.film_id: r.neighbors for r in feeds.similar_films(spark, watch_folder).collect()}
    assert got == _banded(audiences)


def test_search_recall(spark, watch_folder, watched):
    exact, banded = _best(watched, lambda a, b: watched[a] & watched[b]), _banded(watched)
    expected = {m: (len(near), len(set(near) & set(banded.get(m, ())))) for m, near in exact.items()}
    rows = feeds.watch_search_recall(spark, watch_folder).collect()
    assert {r.id: (r.n_exact, r.found) for r in rows} == expected
    assert all(r.recall == r.found / r.n_exact for r in rows)


def test_itemset_sizes(spark, scratch):
    lines = ["a,b,c", "a,b,c", "a,b", "a", "", "d"]
    _save(spark, scratch, "basket_lines", [("part-0", n + 1, x) for n, x in enumerate(lines)], "file string, line_no bigint, line string")
    rows = feeds.checkout_itemset_sizes(spark, scratch, s=0.3).orderBy("size").collect()
    assert [tuple(r) for r in rows] == [(1, 3, 4), (2, 3, 3), (3, 1, 2)]


def test_near_duplicate_documents(spark, scratch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "two words", "two  words"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([30, 60, 120]))
        last, middle = [*base[:-1], "other"], [*base[: len(base) // 2], "other", *base[len(base) // 2 + 1 :]]
        texts += [" ".join(base), "  ".join(base), " ".join(last), " ".join(middle)]
    _save(spark, scratch, "documents", list(enumerate(texts)), "doc_id bigint, text string")

    def shingles(text):
        found = (text or "").split()
        return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()

    sets = {i: s for i, s in enumerate(map(shingles, texts)) if s}
    expected = {(a, b): _jaccard(sets[a], sets[b]) for a in sets for b in sets if a < b and _jaccard(sets[a], sets[b]) >= 0.8}
    rows = documents.near_duplicate_documents(spark, scratch).collect()
    got = {(r.doc_a, r.doc_b): r.jaccard for r in rows}
    assert len(got) == len(rows)
    assert got.items() <= expected.items()
    # Banding may miss a few pairs near the threshold, none of the very similar ones here.
    assert {p for p, j in expected.items() if j >= 0.9} <= got.keys()
