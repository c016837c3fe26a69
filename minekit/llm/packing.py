"""Pack texts into training sequences of fixed capacity: best fit with conflicts.

Bins are kept in the order of their residual space.  Each carries two bitmaps: the sources
and the duplicate clusters of what it holds.  A piece goes to the tightest bin that is
compatible: the search starts at the first bin with enough room and moves on to the next larger
residual while a bitmap shows a conflict.  So no sequence holds two copies of one text, nor more texts of one source than
allowed.  With fewer sources than a sequence has room for texts, this leaves space empty: allow more then.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from minekit.llm.exact_dedup import WHITE_SPACE
from minekit.llm.skew import row_ids

CAPACITY = 8_192
# Pieces packed together by one task; each group leaves a few bins that another could have filled.
PIECES_PER_GROUP = 10_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int = 1) -> list[int]:
    """The bin of each piece, in the given order; a negative source or cluster conflicts with nothing."""
    residuals: list[int] = []  # ascending, of the bins in ``order``
    order: list[int] = []
    # Per bin a bitmap of clusters, and bitmaps of the sources that it holds at least once, twice, ... per_source times.
    copied: list[int] = []
    used: list[list[int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        of_source = 1 << source if source >= 0 else 0
        of_cluster = 1 << cluster if cluster >= 0 else 0
        at = bisect_left(residuals, size)
        while at < len(order) and (used[order[at]][-1] & of_source or copied[order[at]] & of_cluster):
            at += 1
        if at < len(order):
            chosen, left = order.pop(at), residuals.pop(at) - size
            copied[chosen] |= of_cluster
        else:
            chosen, left = len(used), capacity - size
            used.append([0] * per_source)
            copied.append(of_cluster)
        for times, held in enumerate(used[chosen]):
            if not held & of_source:
                used[chosen][times] = held | of_source
                break
        if left:
            to = bisect_right(residuals, left)
            residuals.insert(to, left)
            order.insert(to, chosen)
        placed.append(chosen)
    return placed


def pack(
    docs: DataFrame,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | None = None,
    per_source: int = 1,
) -> DataFrame:
    """``doc_id, start, length, sequence, position, offset``: where each piece of each text lies.

    ``text`` is a string or an array, say of token ids; an array's pieces come along as the column ``piece``.  It is cut into pieces of
    ``capacity`` characters or elements and a rest; an empty or null one is one empty piece.  ``start`` and ``length`` are the piece's
    characters in the text (from 0), ``position`` and ``offset`` its place and first character in the sequence.

    The pieces of one sequence are of different clusters, and at most ``per_source`` of one source.  A null source conflicts with
    none.  ``cluster`` names a column that is equal for copies and may be null; without it, texts that differ in white space only are copies.
    """
    spaced = isinstance(docs.schema[text].dataType, StringType)
    length = F.char_length(F.coalesce(F.col(text), F.lit(""))) if spaced else F.greatest(F.coalesce(F.size(text), F.lit(0)), F.lit(0))
    same = F.col(cluster) if cluster else F.translate(text, WHITE_SPACE, "") if spaced else F.col(text)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.xxhash64(same).alias("cluster"),
        (same.isNull() if cluster else F.lit(False)).alias("_free"), length.alias("_n"), *([] if spaced else [F.col(text).alias("_whole")]),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.col("_n") - 1, F.lit(0)), F.lit(capacity))
    cut = rows.withColumn("start", F.explode(starts)).withColumn("length", F.least(F.col("_n") - F.col("start"), F.lit(capacity)))
    if not spaced:
        cut = cut.withColumn("piece", F.coalesce(F.slice("_whole", F.col("start") + 1, F.lit(capacity)), F.array().cast(docs.schema[text].dataType))).drop("_whole")
    pieces = row_ids(cut)
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        clusters, counts = pd.factorize(frame["cluster"])[0], frame.groupby("cluster")["cluster"].transform("size")
        repeated = np.where((counts > 1) & ~frame["_free"], clusters, -1)  # others cannot conflict
        repeated = np.where(repeated >= 0, pd.factorize(repeated)[0], -1)
        bins = best_fit(frame["length"].tolist(), pd.factorize(frame["source"])[0].tolist(), repeated.tolist(), capacity, per_source)
        by_bin = frame.assign(bin=bins).groupby("bin")
        return pd.DataFrame({
            "_row": frame["_row"], "sequence": (frame["group"].to_numpy(np.int64) << 32) + np.array(bins, np.int64),
            "position": by_bin.cumcount(), "offset": by_bin["length"].cumsum() - frame["length"],
        })

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("_row"), F.lit(groups)).cast("int"))
    placed = grouped.select("_row", "source", "cluster", "_free", "length", "group").groupBy("group").applyInPandas(
        pack_group, "_row long, sequence long, position int, offset int"
    )
    return pieces.join(placed, "_row").select("doc_id", "start", "length", "sequence", "position", "offset", *([] if spaced else ["piece"]))
