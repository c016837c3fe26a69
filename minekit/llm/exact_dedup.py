"""Exact duplicates of whole texts, found with counting quotient filters.

Every text has a 64-bit fingerprint.  Its upper bits are the quotient, which
names a block of the filter and a slot in it; its lower bits are the remainder, stored in that
slot's sorted run together with a count.  Each partition builds a filter of its own
rows.  Filters merge without loss: runs of equal quotients are merged by
remainder and their counts added.  Only texts whose fingerprint counts more than one
go on to be verified by the SHA-256 of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import join_hot, keep_rows, row_ids

SLOT_BITS = 16
# Rows of the input for each block of the merged filter, on average; a block is merged by one task.
ROWS_PER_BLOCK = 1 << 17
# A partition's filter is written out and begun anew after so many fingerprints.
ROWS_PER_FILTER = 1 << 20
WHITE_SPACE = " \t\n\x0b\x0c\r"


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> Iterator[tuple[int, bytes]]:
    """The blocks of a filter over ``fingerprints``, which are distinct, sorted and unsigned.

    A block holds its occupied slots, the length of each slot's run, and the
    runs' remainders and counts in ascending order.
    """
    blocks = fingerprints >> np.uint64(64 - block_bits) if block_bits else np.zeros(len(fingerprints), np.uint64)
    low = 64 - block_bits - SLOT_BITS
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    for part, n in zip(np.split(fingerprints, cuts), np.split(counts, cuts), strict=True):
        if not len(part):
            continue
        block = int(part[0] >> np.uint64(64 - block_bits)) if block_bits else 0
        slots = ((part >> np.uint64(low)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.uint16)
        occupied, runs = np.unique(slots, return_counts=True)
        remainders = part & np.uint64((1 << low) - 1)
        head = np.array([len(occupied), len(part)], np.uint32)
        yield block, b"".join(
            a.tobytes() for a in (head, occupied, runs.astype(np.uint32), remainders, n.astype(np.uint64))
        )


def unpack_filter(block: int, data: bytes, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that ``pack_filter`` stored in one block."""
    slots, rows = np.frombuffer(data, np.uint32, 2)
    occupied = np.frombuffer(data, np.uint16, slots, 8)
    runs = np.frombuffer(data, np.uint32, slots, 8 + 2 * slots)
    remainders = np.frombuffer(data, np.uint64, rows, 8 + 6 * slots)
    counts = np.frombuffer(data, np.uint64, rows, 8 + 6 * slots + 8 * rows)
    low = np.uint64(64 - block_bits - SLOT_BITS)
    upper = np.uint64((block << (64 - block_bits)) & (2**64 - 1))
    return upper | (np.repeat(occupied, runs).astype(np.uint64) << low) | remainders, counts


def _sum_by_value(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(rows: DataFrame, column: str, n_rows: int) -> DataFrame:
    """``(column, copies)`` for each value of the long ``column`` that occurs more than once.

    ``n_rows`` sets how many blocks the merged filter has, hence how
    many tasks merge it; results do not depend on it.
    """
    block_bits = max(0, int(np.ceil(np.log2(max(1, n_rows) / ROWS_PER_BLOCK))))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def filters() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame(pack_filter(values, counts, block_bits), columns=["block", "filter"])

        for frame in frames:
            held.append(frame[column].to_numpy(np.int64).view(np.uint64))
            if sum(map(len, held)) >= ROWS_PER_FILTER:
                yield filters()
        if held:
            yield filters()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack_filter(b, f, block_bits) for b, f in zip(frame["block"], frame["filter"], strict=True)]
        values, counts = _sum_by_value(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        more = counts > 1
        return pd.DataFrame({column: values[more].view(np.int64), "copies": counts[more].astype(np.int64)})

    filters = rows.where(F.col(column).isNotNull()).select(column).mapInPandas(build, "block long, filter binary")
    return filters.groupBy("block").applyInPandas(merge, f"{column} long, copies long")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: which copy of its text stays.

    Texts are equal when they are identical without ASCII white space.  A null text counts
    as empty, and all empty texts are equal.  Of equal texts the one with the
    most characters stays, then the one with the smallest id (null ids last), then the first row read.

    Returns ``doc_id, keep_id`` (the id of the copy that stays), ``group_size``
    (rows with this text), ``kept`` (true for exactly one row of each group), ``text_sha256``
    (of the text without white space), ``text_hash`` (of the text as it is).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = row_ids(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.char_length(whole).alias("_chars"),
            F.xxhash64(text).alias("text_hash"),
            F.sha2(F.translate(whole, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        ).withColumn("_print", F.xxhash64("text_sha256"))
    )
    suspects = join_hot(digests, repeated_fingerprints(digests, "_print", digests.count()), "_print", "_row", "left_semi")
    best = F.min(F.struct(-F.col("_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row")))
    groups = (
        suspects.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("_best"))
        .select("text_sha256", "group_size", F.col("_best.doc_id").alias("keep_id"), F.col("_best._row").alias("_keep"))
    )
    return join_hot(digests, groups, "text_sha256", "_row").select(
        "doc_id",
        F.when(F.col("_keep").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_keep") == F.col("_row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows equal in id and text count as one."""
    return keep_rows(docs, exact_duplicates(docs, doc_id, text).where("kept"), doc_id, text)
