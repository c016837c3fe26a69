"""Pages, vectors and shards on small made-up rows."""

import time

import numpy as np
from pyspark.sql import functions as F

from minekit.llm import neighbours, page_text, sharding, url_filter
from minekit.llm.url_filter import Rule


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12))
    vectors[50:90] = vectors[50]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0, 2.0]), (None, [1.0] * 12), (3, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5).toPandas()
    assert set(found["query_id"]) == set(range(0, 300, 10))
    for query, part in found.groupby("query_id"):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        want = np.lexsort((np.arange(300), away))[:5]
        assert part.sort_values("rank")["vec_id"].tolist() == want.tolist()
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_main_text_leaves_furniture_out(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>"
        "<div class='x1'>Same line everywhere</div><article><h1>Head &amp; {n}</h1><p><b>First\n  line {n}<br>more<p>Se<i>co</i>nd</p></article>"
        "<div id='comments'>Nice</div><script>var a='</p>';</script><footer>(c)</footer></body></html>"
    )
    rows = [(n, f"http://a.example.com/{n}", page.replace("{n}", str(n))) for n in range(20)]
    rows += [(90, None, None), (91, "http://b", ""), (92, "http://b", "plain <b>text</b> &lt;"), (None, None, "<p>x")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == ("Head & 7 First line 7 more Second", 33)
    assert (found[90], found[91], found[92], found[None]) == (("", 0), ("", 0), ("plain text <", 12), ("x", 1))


def test_names_of_layouts_do_not_drop_the_text():
    def text(html):
        return " ".join(page_text.PageTree().read(html).blocks)

    for name in ("site has-sidebar", "content no-sidebar", "layout sidebar-right"):
        assert text(f"<div class='{name}'><div class='ad'>Buy</div><nav>Home</nav><article><p>Whole text</article></div>") == "Whole text"
        assert text(f"<div class='{name}'><div><p>A text of some length</div><div class='ad'>Buy</div></div><p>End") == "A text of some length End"
    assert text("<main>Short</main><div class='comments'>Much longer than the text</div>") == "Short"


def test_rules_and_distrust(spark):
    rows = [(1, "http://Bad.com/x/1?q", ""), (2, "http://friend.org/", '<a href="http://bad.com/x">b</a>'), (3, "http://fine.org/", '<a href="/x">b</a>')]
    rows += [(4, "http://sub.good.com/a", ""), (5, None, None), (6, "nothing", "x"), (7, "http://good.com", "")]
    rules = [Rule("bad.com", "/", "block"), Rule("good.com", "/", "block"), Rule("good.com", "/a", "allow")]
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found[1] == ("bad.com", "/x/1", "bad.com/", "block")
    assert found[2] == ("friend.org", "/", None, "block")  # its only link leads to a blocked host
    assert found[3][3] == "allow" and found[4][2:] == ("good.com/a", "allow")
    assert found[5] == found[6] == ("", "", None, "allow") and found[7] == ("good.com", "", None, "allow")


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id").unionByName(spark.createDataFrame([(None,), (5,)], "doc_id long"))
    found = sharding.assign_shards(docs, sharding.even_tree(24), sharding.even_tree(25)).toPandas()
    moved = found[found["shard"] != found["grown_shard"]]
    assert len(found) == 6002 and set(moved["grown_shard"]) == {24} and 150 < len(moved) < 350
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and 150 < len(part) < 350
    assert sharding.assign_shards(docs.limit(0), sharding.even_tree(24)).count() == 0


def test_every_shard_count_has_one_placement(spark):
    keys = spark.range(2000)
    placed = keys.select(*(sharding.shard_of(F.col("id"), sharding.even_tree(n)).alias(str(n)) for n in range(1, 41))).toPandas()
    for n in range(1, 40):
        before, after = placed[str(n)], placed[str(n + 1)]
        assert set(after[before != after]) == {n}  # and growing is starting with one more


def test_a_weight_moves_rows_only_into_its_shard(spark):
    tree = sharding.even_tree(8)
    heavier = {**tree, "region0": {**tree["region0"], "rack0": {**tree["region0"]["rack0"], 2: 3.0}}}
    placed = spark.range(4000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).toPandas()
    assert set(placed["b"][placed["a"] != placed["b"]]) == {2}
    assert 1000 < (placed["b"] == 2).sum() < 1400  # 3 of 10


def test_odd_pages_are_read_to_their_end():
    def text(html):
        return " ".join(page_text.PageTree().read(html).blocks)

    assert text("<p>a<![foo[ x>b") == text("<p>a<![ x ]]>b") == "ab"
    assert text("<p>x<!-- x <p>b") == text("<p>x</p") == text("<p>x<div class='b") == "x"
    assert text("<form action='/'><div><p>The whole page</p></div><input></form>") == "The whole page"
    assert text("<form><article>The article</article></form><form>Your name?</form>") == "The article"
    assert text("<article>One<div class=search>two</div><ul id=tags><li>three</ul><div class=comments>Nice</div></article>") == "One two three"
    deep = 50_000
    start = time.time()
    assert text("<div>" * deep + "deep" + "</div>" * deep) == text("<table><td>" * deep + "deep") == "deep"
    assert text("<!--" * deep) == text("<a x='" * deep) == text("</" * deep) == ""
    assert time.time() - start < 60


def test_batches_without_text_and_empty_tables(spark):
    schema = "page_id long, url string, html string"
    for rows in ([(1, None, None)], [(1, "http://a", "")], []):
        found = page_text.main_text(spark.createDataFrame(rows, schema)).collect()
        assert [r["text"] for r in found] == [""] * len(rows)
    assert url_filter.judge_pages(spark.createDataFrame([], schema), [Rule("a.com", "/", "block")]).count() == 0


def test_parts_that_repeat_are_left_out_where_their_name_agrees(spark):
    page = "<article><p>Text of page {n}</p><div class='tags'>News Sport</div><div class='search'>Results of {n}</div></article>"
    rows = [(n, f"http://a.org/{n}", page.replace("{n}", str(n))) for n in range(20)] * 2
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r["text"] for r in found) == sorted(f"Text of page {n} Results of {n}" for n in range(20) for _ in "ab")
