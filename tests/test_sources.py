"""Line readers (strict parsing, quarantine) and writers (round trips)."""

import os

from pyspark.sql import functions as F

from minekit.sources import lines as src
from minekit.sources import sinks

LINE_SCHEMA = "file string, line_no bigint, line string"


def feed(spark, lines, **extra):
    rows = [("f", n + 1, line, *extra.values()) for n, line in enumerate(lines)]
    schema = LINE_SCHEMA + "".join(f", {k} string" for k in extra)
    return spark.createDataFrame(rows, schema)


def test_matrix_reader_rules(spark):
    lines = ["row,col,value", "1,2,3", "010000123,5,-4", "1,2,3,checked", "1,2", " 1,2,3", "1,2, 4.5", "", "+7,-0,9",
             "99999999999999999999,1,1", "1,2,3"]
    parsed = src.parse_matrix_lines(feed(spark, lines, matrix="a"))
    good = [(r.i, r.j, r.v) for r in src.read_matrix(feed(spark, lines, matrix="a"), "a").orderBy("line_no").collect()]
    assert good == [(1, 2, 3), (10000123, 5, -4), (1, 2, 3), (7, 0, 9), (1, 2, 3)]
    assert src.rejected_lines(parsed).count() == 6


def test_basket_reader_keeps_text_exactly(spark):
    got = [r["items"] for r in src.read_baskets(feed(spark, ["b,a,a", "", "Popcorn,popcorn ,popcorn", "x,,"])).orderBy("line_no").collect()]
    assert got == [["a", "b"], [""], ["Popcorn", "popcorn", "popcorn "], ["", "x"]]


def test_item_set_reader_rules_and_last_valid_line(spark):
    lines = ["U1,5,007, 12", "U2", "U,12,40", "U3,12a", "U4,1,,2", "", "U1,9,9", "U1,bad", "X-5,3"]
    sets = {r.id: r["items"] for r in src.read_item_sets(feed(spark, lines)).collect()}
    assert sets == {1: ["9"], -5: ["3"]}
    rejected = {r.line_no for r in src.rejected_lines(src.parse_watch_lines(feed(spark, lines))).collect()}
    assert rejected == {2, 3, 4, 5, 6, 8}


def test_rating_reader_rules(spark):
    files = spark.createDataFrame([("f", 3, 2)], "file string, n_rows bigint, n_cols bigint")
    lines = ["1,1,5", "1,1,3", "0,1,4", "4,1,4", "2,3,1", "2,2,4.5", "2,2", "", "2,2,0", "3,2,2"]
    cells = {(r.i, r.j): (r.v, r.n_lines) for r in src.read_ratings(feed(spark, lines), files).collect()}
    assert cells == {(1, 1): (3.0, 2), (2, 2): (0.0, 1), (3, 2): (2.0, 1)}
    other = spark.createDataFrame([("g", 1, "1,1,1")], LINE_SCHEMA)
    assert src.read_ratings(other, files).count() == 0


def test_matrix_writer_round_trip(spark, scratch):
    product = spark.createDataFrame([(1, 2, -3), (10, 20, 0), (5, 5, 2**40)], "i bigint, j bigint, v bigint")
    lines = sinks.write_matrix(product, f"{scratch}/m")
    assert sorted(r.line for r in lines.collect()) == ["1,2\t-3", "10,20\t0", "5,5\t1099511627776"]
    back = spark.read.text(f"{scratch}/m").select(F.split("value", "[,\t]").alias("p"))
    assert sorted(tuple(int(x) for x in r.p) for r in back.collect()) == [(1, 2, -3), (5, 5, 2**40), (10, 20, 0)]


def test_itemset_writer_quotes_minimally_and_sorts_as_lists(spark, scratch):
    sets = spark.createDataFrame(
        [(["2"],), (["10"],), (["10", "2"],), ([""],), (['say "hi"', "a,b"],), (["a b"],)], "items array<string>"
    )
    written = sinks.write_itemsets(sets, f"{scratch}/csv")
    lines = [r.line for r in written.orderBy("position").collect()]
    assert lines == ['""', "10", "10,2", "2", "a b", '"a,b","say ""hi"""']
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".txt")]
    with open(os.path.join(f"{scratch}/csv", files[0]), "rb") as fh:
        assert fh.read().count(b"\r\n") == 6


def test_neighbor_writer_orders_by_number(spark, scratch):
    df = spark.createDataFrame([(10, [3, 2]), (9, [10]), (2, [9, 10])], "id bigint, neighbors array<bigint>")
    lines = [r.line for r in sinks.write_neighbors(df, f"{scratch}/n").orderBy("position").collect()]
    assert lines == ["U2:U9,U10", "U9:U10", "U10:U2,U3"]


def test_rmse_trace_writer(spark, scratch):
    trace = spark.createDataFrame(
        [("a/x.txt", 2, 0.123456), ("a/x.txt", 1, 1.5), ("b.txt", 1, 12.34567)], "file string, iteration int, rmse double"
    )
    got = {(r.file, r.iteration): r.line for r in sinks.write_rmse_trace(trace, f"{scratch}/t").collect()}
    assert got == {("a/x.txt", 1): "1.5000", ("a/x.txt", 2): "0.1235", ("b.txt", 1): "12.3457"}
