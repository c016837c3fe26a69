"""Joins and row numbers that stay even when one key holds a large share of all rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minekit.workspace import checkpoint_root, write_table

# A key with more rows than ROWS_PER_SALT is split; at most HOT_KEYS keys are (and broadcast).
ROWS_PER_SALT = 20_000
HOT_KEYS = 1_000


def join_hot(many: DataFrame, one: DataFrame, key: str, spread: str, how: str = "left") -> DataFrame:
    """Join ``many`` with ``one`` on ``key`` where few keys may hold most rows of ``many``.

    ``one`` has at most one row for each key.  The most frequent keys of ``many``, HOT_KEYS at
    most, are looked up first.  Each is split by a hash of the column ``spread``, and its row of
    ``one`` is copied once for each part.  Without such keys this is a plain join.
    A null key matches nothing.  ``how`` is left, inner, left_semi or left_anti.
    """
    counts = many.groupBy(key).agg(F.count("*").alias("_n"))
    frequent = counts.where((F.col("_n") > ROWS_PER_SALT) & F.col(key).isNotNull()).orderBy(F.desc("_n"), key)
    hot = frequent.select(key, F.ceil(F.col("_n") / ROWS_PER_SALT).cast("int").alias("_salts")).limit(HOT_KEYS).collect()
    if not hot:
        return many.join(one, key, how)
    schema = many.select(key).schema.add("_salts", "integer")
    split = F.broadcast(many.sparkSession.createDataFrame(hot, schema))
    salts = F.coalesce("_salts", F.lit(1))
    left = many.join(split, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread), salts).cast("int"))
    right = one.join(split, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return left.drop("_salts").join(right.drop("_salts"), [key, "_salt"], how).drop("_salt")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a table in a new folder below the session's shared checkpoint folder.

    What reads it starts from a plain scan: plans stay small however many steps came before, and a
    lost executor costs no more than the step at hand.
    """
    return write_table(df, f"{checkpoint_root(df.sparkSession)}/minekit/steps/{uuid.uuid4().hex}")


def row_ids(df: DataFrame, name: str = "_row") -> DataFrame:
    """Number the rows once and for all: the result is stored, so that the numbers never change."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def gapless(numbered: DataFrame, group: str, name: str, row: str = "_row") -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... within each ``group``, without gathering a group in one task.

    ``numbered`` comes from ``row_ids``, whose numbers hold the partition in
    their upper bits.  Rows are numbered within (partition, group), which a
    partition's size bounds, and shifted by what earlier partitions hold.
    """
    parts = numbered.withColumn("_part", F.shiftright(row, 33))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("_part", group).agg(F.count("*").alias("_n"))
        .select("_part", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_part", group).orderBy(row)
    return (
        parts.withColumn("_at", F.row_number().over(within) - 1)
        .join(offsets, ["_part", group])
        .withColumn(name, F.col("_at") + F.col("_offset"))
        .drop("_part", "_at", "_offset")
    )


def keep_rows(docs: DataFrame, kept: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose id and text hash are in ``kept (doc_id, text_hash)``, each such pair once."""
    wanted = kept.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_kept"))
    return (
        docs.withColumn("_hash", F.xxhash64(text))
        .join(wanted, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_kept")), "left_semi")
        .dropDuplicates([doc_id, "_hash"])
        .drop("_hash")
    )
