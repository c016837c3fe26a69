"""Nearest neighbours by shifted Hilbert curves.

Vectors are turned by a random rotation.  Each of several curves takes a few of the turned
coordinates, shifts them, and orders all vectors along a Hilbert curve through these coordinates, range-partitioned
by Spark.  Rows next to a query on some curve are its first candidates; ranked by exact distance,
they give a radius within which all nearest neighbours must lie.

Where vectors have no low-dimensional structure, neighbours in space need not be neighbours
on any curve.  So the radius is used: stored blocks of vectors are compared with the
queries, block by block, and what is closer than the radius joins the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minekit.llm.skew import stored

CURVES = 4
AXES = 8  # coordinates of a curve
BITS = 7  # bits of a coordinate; AXES * BITS stays below 63
WINDOW = 32  # rows taken on either side of a query
BLOCK = 4_096  # queries or vectors compared at once


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells (rows of unsigned integers below 2^bits), by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            high = (x[axis] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> b & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Positions of vectors on one shifted curve; only directions count, so any scale will do."""
    size = vectors.shape[1]
    draws = np.random.default_rng([curve, size])
    axes = min(AXES, size)
    turned = vectors @ np.linalg.qr(draws.normal(size=(size, size)))[0][:, :axes]
    turned = turned / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300) * np.sqrt(size)
    cells = (turned + 4 + draws.uniform(0, 1, axes)) / 9 * 2**BITS
    return hilbert_keys(np.clip(cells, 0, 2**BITS - 1).astype(np.int64), BITS)


def exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each row of ``vectors``."""
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector once for every curve."""
    for frame in frames:
        for size, rows in frame.groupby(frame["vector"].map(len)):
            vectors = np.stack(rows["vector"].to_numpy())
            for curve in range(CURVES):
                yield rows.assign(size=size, curve=curve, key=curve_keys(vectors, curve))


def _windows(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each query its ``k`` best rows among WINDOW on either side; frames come in the order of the curves."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for frame in frames:
            frame = frame if tail is None else pd.concat([tail, frame])
            tail = frame.tail(2 * WINDOW)
            for _, rows in frame.groupby(["size", "curve"], sort=False):
                ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy()
                vectors = np.stack(rows["vector"].to_numpy())
                for at in np.flatnonzero(asks):
                    near = np.arange(max(0, at - WINDOW), min(len(rows), at + WINDOW + 1))
                    near = near[~asks[near] & (ids[near] != ids[at])]
                    if len(near):
                        score = exact(vectors[at], vectors[near])
                        best = np.lexsort((ids[near], score))[:k]
                        yield pd.DataFrame({"query_id": ids[at], "vec_id": ids[near][best], "score": score[best]})

    return search


def _blocks(columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows packed into blocks: numbers as bytes, so that a block is one row."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(rows), BLOCK):
                    part = rows.iloc[at : at + BLOCK]
                    packed = {c: [part[c].to_numpy().tobytes()] for c in columns}
                    yield pd.DataFrame({"size": size} | packed | {"vectors": [np.stack(part["vector"].to_numpy()).tobytes()]})

    return pack


def _closer(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Of each pair of blocks, for each query at most ``k`` vectors within its radius."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, asked, radius = np.frombuffer(row.vec_id), np.frombuffer(row.query_id), np.frombuffer(row.radius)
                ids, asked = ids.view(np.int64), asked.view(np.int64)
                vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                queries = np.frombuffer(row.queries).reshape(len(asked), -1)
                # A query whose radius ends before the ball around the block has nothing here.
                centre = vectors.mean(axis=0)
                reach = exact(centre, vectors).max() * (1 + 1e-9)
                for at in np.array_split(np.flatnonzero(exact(centre, queries) * (1 - 1e-9) <= radius + reach), 16):
                    squares = (queries[at] ** 2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * queries[at] @ vectors.T
                    slack = 1e-9 * (squares.max() + radius[at][np.isfinite(radius[at])].max(initial=0) ** 2 + reach**2 + 1e-300) if len(at) else 0
                    for query, near in zip(at, squares <= radius[at][:, None] ** 2 + slack, strict=True):
                        near = np.flatnonzero(near & (ids != asked[query]))
                        if len(near):
                            score = exact(queries[query], vectors[near])
                            best = np.lexsort((ids[near], score))[:k]
                            yield pd.DataFrame({"query_id": asked[query], "vec_id": ids[near][best], "score": score[best]})

    return compare


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, ranked; a vector found several times counts once."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", complete: bool = True
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: ``query_id, rank, vec_id, score``.

    The score is the Euclidean distance in double precision; ties go to the smaller id; a
    query's own id is no candidate.  Vectors that are null, zero, or hold null or non-finite
    numbers take no part, nor do null ids.  Vectors of different length are never compared.  Of
    rows that share an id, the smallest vector counts.  With ``complete`` false only rows next to a
    query on a curve are found.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        fine = F.coalesce(~odd & F.exists(values, lambda x: x != 0), F.lit(False))
        rows = df.where(F.col(vec_id).isNotNull() & fine).select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"))
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    rows, asked = stored(usable(vectors)), stored(usable(queries))
    everyone = rows.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True)))
    place = ["size", "curve", "key", "vec_id"]
    keyed = everyone.mapInPandas(_keyed, "vec_id long, vector array<double>, asks boolean, size int, curve int, key long")
    found_type = "query_id long, vec_id long, score double"
    found = stored(_best(keyed.repartitionByRange(*place).sortWithinPartitions(*place).mapInPandas(_windows(k), found_type), k))
    if complete:
        # Blocks follow the first curve, so that each covers a small region where the data allow it.
        first = keyed.where("curve = 0 and not asks").repartitionByRange(*place).sortWithinPartitions(*place)
        stock = stored(first.mapInPandas(_blocks(["vec_id"]), "size int, vec_id binary, vectors binary"))
        radius = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("radius"))
        wanted = asked.withColumnRenamed("vec_id", "query_id").join(radius, "query_id", "left").fillna(float("inf"), ["radius"])
        wanted = stored(wanted.mapInPandas(_blocks(["query_id", "radius"]), "size int, query_id binary, radius binary, vectors binary"))
        wanted = wanted.withColumnRenamed("vectors", "queries").withColumnRenamed("size", "_size")
        # The stated queries meet all rows in blocks: one row of this product is a pair of blocks.
        pairs = stock.crossJoin(wanted).where("size = _size")
        found = _best(found.drop("rank").union(pairs.mapInPandas(_closer(k), found_type)), k)
    return found.select("query_id", "rank", "vec_id", "score")
