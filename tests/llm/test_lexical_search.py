"""Ranked search against SQL and on odd rows."""

import duckdb
import pytest

from minekit.llm import lexical_search
from minekit.sources.tables import load_table


@pytest.mark.parametrize("terms_per_block", [200_000, 300])
def test_ranks_equal_sql(spark, data_root, monkeypatch, terms_per_block):
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", terms_per_block)
    folder = f"{data_root}/sf0.001"
    found = lexical_search.search(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        want = db.sql(lexical_search.RANKED_SEARCH_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_odd_rows_and_equal_texts(spark):
    rows = [(n, "the Cat, the dog", "x") for n in range(200, 80, -1)] + [(5, "cat", "x"), (5, "cat", "x"), (None, "cat", "x")]
    rows += [(6, None, "x"), (7, "", "x"), (8, "--", "x"), (9, "other " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bag string")
    items = spark.createDataFrame([(1, "CAT"), (1, "cat cat"), (2, None), (3, "nowhere"), (None, "dog")], "item_id int, text string")
    found = lexical_search.search(docs, items, k=10).collect()
    ranked = {key: [(r["rank"], r["doc_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["item_id"] == key] for key in (1, 2, 3, None)}
    assert ranked[1] == list(enumerate([5, 5, *range(81, 89)], 1))
    assert ranked[None] == list(enumerate(range(81, 91), 1))
    assert ranked[2] == ranked[3] == []
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
