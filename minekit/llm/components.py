"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links (a, b)``; nodes share a root exactly if links join them.

    In each round every node moves to the neighbour (or itself) that draws the smallest hash, and
    links follow their ends.  At least the node with the largest draw of each
    component disappears, in practice about half of the nodes, until no link is left.
    A node with very many links is no single task's work: its draws are combined before the shuffle, and
    adaptive execution splits its part of a join.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    labels = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))

        def draw(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(column, F.lit(turn)), F.col(column).alias("to"))

        moves = stored(
            both.groupBy("a").agg(F.min(draw("b")).alias("_best"))
            .select(F.col("a").alias("node"), F.least("_best", draw("a"))["to"].alias("root"))
        )
        ends = {end: moves.toDF(end, f"_{end}") for end in ("a", "b")}
        moved = links.join(ends["a"], "a").join(ends["b"], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = stored(moved.where("a <> b").distinct())
        onward = moves.toDF("root", "_next")
        labels = moves if labels is None else labels.join(onward, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
        turn += 1
    return links.toDF("node", "root") if labels is None else stored(labels)
