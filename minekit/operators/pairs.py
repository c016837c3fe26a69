"""Pairs of rows that share a key, spread over many tasks.

Banded similarity search and exact co-occurrence both need the pairs of
ids that share a key (a band bucket, an item).  Those pairs are the
answer, but a plain self-join sends every member of a key to one task, so
a key holding a third of the rows would make one task enumerate a ninth
of all pairs.  :func:`pairs_sharing_key` splits each key's members into
``ceil(n / block_rows)`` blocks by a hash of the id and joins block against
block, so no task sees more than about ``block_rows`` members per side.
Small keys keep a single block and cost one ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_parts(df: DataFrame) -> int:
    """The session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over the shuffle width.

    Signatures and pair enumeration cost far more per row than reading, so
    a small input read as one split would put all of that work on one task.
    """
    return df.repartition(shuffle_parts(df))


# Members per block of one key; a task compares at most about this many
# members per side.
BLOCK_ROWS = 2048


def in_blocks(rows: DataFrame, keys: Sequence[str], id_col: str, block_rows: int) -> DataFrame:
    """``rows`` without null keys, with the number of blocks of their key, ``_nb``, and the block of their id, ``_blk``."""
    # Only keys of more than one block are looked up: a short list, which
    # adaptive execution broadcasts, so that a hot key's rows need not meet.
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > F.lit(block_rows))
    sized = rows.dropna(subset=list(keys)).join(sizes, list(keys), "left")
    n_blocks = F.coalesce(F.ceil(F.col("_n") / F.lit(block_rows)), F.lit(1)).cast("int")
    return sized.select(*rows.columns, F.pmod(F.xxhash64(id_col), n_blocks.cast("bigint")).cast("int").alias("_blk"), n_blocks.alias("_nb"))


def pairs_sharing_key(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    carry: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every unordered pair of distinct ids sharing the same ``keys`` values.

    ``rows`` holds one row per (key, id).  Returns ``keys``, ``a < b`` and,
    for each column in ``carry``, ``a_<col>`` and ``b_<col>`` taken from the
    rows of ``a`` and ``b``.  A pair sharing several keys appears once per
    shared key.
    """
    keys = list(keys)
    blocked = in_blocks(rows, keys, id_col, block_rows).select(
        *keys, F.col(id_col).alias("_id"), *[F.col(c).alias(f"_c_{c}") for c in carry], "_blk", "_nb"
    )
    # A member of block i meets block j >= i as the left side and block j <= i as the right side.
    left = blocked.select(
        *keys,
        F.col("_blk").alias("_lo"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_hi"),
        F.col("_id").alias("_l"),
        *[F.col(f"_c_{c}").alias(f"_l_{c}") for c in carry],
    )
    right = blocked.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"),
        F.col("_blk").alias("_hi"),
        F.col("_id").alias("_r"),
        *[F.col(f"_c_{c}").alias(f"_r_{c}") for c in carry],
    )
    # A fixed partition count keeps adaptive execution from packing the
    # (small in bytes, large in pairs) block join into a few tasks.
    parts = shuffle_parts(rows)
    left = left.repartition(parts, *keys, "_lo", "_hi")
    right = right.repartition(parts, *keys, "_lo", "_hi")
    joined = left.join(right, [*keys, "_lo", "_hi"]).where(
        (F.col("_l") != F.col("_r")) & ((F.col("_lo") < F.col("_hi")) | (F.col("_l") < F.col("_r")))
    )
    swap = F.col("_l") > F.col("_r")
    return joined.select(
        *keys,
        F.least("_l", "_r").alias("a"),
        F.greatest("_l", "_r").alias("b"),
        *[F.when(swap, F.col(f"_r_{c}")).otherwise(F.col(f"_l_{c}")).alias(f"a_{c}") for c in carry],
        *[F.when(swap, F.col(f"_l_{c}")).otherwise(F.col(f"_r_{c}")).alias(f"b_{c}") for c in carry],
    )
