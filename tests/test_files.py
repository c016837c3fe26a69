"""The text-file jobs: the worked examples, from files to written text."""

import os

from minekit.plans import files


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_matrix_product_files(spark, scratch):
    a = write(scratch, "a.txt", ["1,1,1", "1,2,2", "2,1,3", "2,3,-1", "3,4,7"])
    b = write(scratch, "b.txt", ["1,1,4", "1,2,1", "2,1,5", "3,2,3"])
    lines = files.matrix_product_files(spark, a, b, f"{scratch}/out")
    assert sorted(r.line for r in lines.collect()) == ["1,1\t14", "1,2\t1", "2,1\t12", "2,2\t0"]


def test_frequent_itemsets_file(spark, scratch):
    path = write(scratch, "baskets.txt", ["1,2,3", "1,2,10", "1,2,3,10", "2,3", "1,2,3,3", "10", "1,10", "2,4"])
    lines = files.frequent_itemsets_file(spark, path, 0.375, f"{scratch}/out", method="son")
    assert [r.line for r in lines.orderBy("position").collect()] == [
        "1", "1,10", "1,2", "1,2,3", "1,3", "10", "2", "2,3", "3",
    ]


def test_similar_members_file(spark, scratch):
    path = write(scratch, "watch.txt", ["U1,0,12,45,77", "U2,0,12,45,77", "U13,8", "U14,108", "U12,31"])
    lines = files.similar_members_file(spark, path, f"{scratch}/out")
    assert [r.line for r in lines.orderBy("position").collect()] == ["U1:U2", "U2:U1", "U13:U14", "U14:U13"]


def test_rating_files(spark, scratch):
    m = [[5, 3, 0, 1], [4, 0, 0, 1], [1, 1, 0, 5], [1, 0, 2, 4], [0, 1, 5, 4]]
    path = write(scratch, "r.txt", [f"{i + 1},{j + 1},{m[i][j]}" for i in range(5) for j in range(4) if m[i][j]])
    als = files.als_file(spark, path, 5, 4, 2, 3, f"{scratch}/als")
    assert [r.line for r in als.orderBy("iteration").collect()] == ["1.6823", "1.6584", "1.6563"]
    uv = files.uv_file(spark, path, 5, 4, 2, 2, f"{scratch}/uv")
    assert [r.line for r in uv.orderBy("iteration").collect()] == ["1.4382", "1.2984"]
