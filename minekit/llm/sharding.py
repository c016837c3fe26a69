"""Assign rows to storage shards by a hierarchical weighted hash tree.

The tree has three levels: regions, racks and shards.  For each row every shard draws an exponential number from a
hash of the row's key and the shard, divided by the shard's weight.  A rack's draw is the smallest of its shards', a region's
the smallest of its racks'; such a draw falls as if it came from the summed weight.  The row descends to the smallest draw at each level.
So a shard receives rows in proportion to its weight.  A changed weight moves rows only into or out of the
shards that changed: all other draws stay as they were, in the same subtree too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import gapless, row_ids

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4

# {region: {rack: {shard: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """A tree of equal shards 0, 1, ...: racks of four shards, regions of two racks.

    The tree for one shard more only adds that shard, so that rows move nowhere else.
    """
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _smallest(draws: list[Column]) -> Column:
    return draws[0] if len(draws) == 1 else F.least(*draws)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to.  Shards of weight 0 receive nothing."""

    def draw(shard: int, weight: float) -> Column:
        """-ln(u) / weight with u uniform in (0, 1), and the shard; of equal draws the smaller shard's is smaller."""
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    regions = []
    for racks in tree.values():
        live = [[draw(shard, weight) for shard, weight in shards.items() if weight > 0] for shards in racks.values()]
        if any(live):
            regions.append(_smallest([_smallest(shards) for shards in live if shards]))
    if not regions:
        raise ValueError("the tree has no shard of positive weight")
    return _smallest(regions)["shard"]


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... within the shard) and, if ``grown`` is given, ``grown_shard``.

    Rows with equal keys, null included, meet in one shard.  Slots follow the
    order in which rows were read.  The columns ``shard``, ``slot`` and
    ``grown_shard`` of the input, if any, are replaced.
    """
    placed = docs.drop("slot", "grown_shard").withColumn("shard", shard_of(F.col(key), tree))
    if grown is not None:
        placed = placed.withColumn("grown_shard", shard_of(F.col(key), grown))
    return gapless(row_ids(placed), "shard", "slot").drop("_row")
