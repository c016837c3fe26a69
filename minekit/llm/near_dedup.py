"""Near-duplicate texts by b-bit MinHash.

A text is the set of its word shingles.  NUM_HASHES minima describe a set: groups of
ROWS of them are hashed into bands, and their two lowest bits are packed into
words.  Sets that share a band are candidates; counting equal bits, corrected for bits
equal by chance, estimates their similarity; pairs that may be similar
enough are confirmed on the full sets.

No bucket of a band is expanded into pairs.  First each set is compared with the hub
of its bucket, the member that meets most others.  What is linked forms
components.  Buckets that still hold several components are compared member by member inside tasks,
in blocks, and only confirmed links leave them.  Joins on buckets and hubs rely on
adaptive execution, which splits the partition of a frequent key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.llm.components import components
from minekit.llm.skew import keep_rows, row_ids, stored
from minekit.llm.words import BASE, mix, shingle_sets

# A pair of similarity 0.8 shares no band with probability (1 - 0.8^4)^32 = 5e-8.
ROWS, BANDS = 4, 32
NUM_HASHES = ROWS * BANDS
LOW_BITS = 2
CHANCE = 2.0**-LOW_BITS
# Estimates may fall short by so many standard errors before a pair is given up.
ERRORS = 5.0
BLOCK = 2_000
TEXTS_AT_ONCE = 256

_seeds = np.random.default_rng(20).integers(0, 2**63, (2, NUM_HASHES), dtype=np.uint64)
FACTORS, SHIFTS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    lowest = np.full(NUM_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[at : at + 4096, None] * FACTORS + SHIFTS).min(axis=0))
    return lowest


def bands_and_bits(lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of minima: the hash of each band, and the packed low bits, both as signed 64-bit numbers."""
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(lowest), BANDS))
    for row in range(ROWS):
        bands = mix(bands * np.uint64(BASE) + lowest[:, row::ROWS])
    per_word = 64 // LOW_BITS
    low = (lowest & np.uint64(2**LOW_BITS - 1)).reshape(len(lowest), -1, per_word)
    bits = (low << (np.arange(per_word, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(axis=2, dtype=np.uint64)
    return bands.view(np.int64), bits.view(np.int64)


def least_estimate(similarity: float) -> float:
    """The smallest estimate that a pair of at least ``similarity`` may have."""
    equal = CHANCE + (1 - CHANCE) * similarity
    return similarity - ERRORS * np.sqrt(equal * (1 - equal) / NUM_HASHES) / (1 - CHANCE)


def estimated(a: str, b: str) -> Column:
    """The similarity of two sets estimated from the arrays of packed bits ``a`` and ``b``."""
    differ = F.lit(0)
    for word in range(NUM_HASHES * LOW_BITS // 64):
        x = F.col(a)[word].bitwiseXOR(F.col(b)[word])
        differ += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return ((1 - differ / NUM_HASHES) - CHANCE) / (1 - CHANCE)


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets([t or "" for t in part.column("text").to_pylist()], width)
                bands, bits = bands_and_bits(np.array([minima(s) for s in sets]))
                full = [len(s) > 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([b if f else None for b, f in zip(bands, full, strict=True)], pa.list_(pa.int64())),
                        pa.array([b if f else None for b, f in zip(bits, full, strict=True)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set_key", "bands", "bits"],
                )
    return sketch


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets([t or "" for t in part.column("text").to_pylist()], width)
                values = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("node"), values], ["node", "shingles"])
    return shingle


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common * 100 >= (F.size("_a") + F.size("_b") - common) * round(similarity * 100)).select("a", "b")


def _groups(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal ``key`` in frames sorted by it; a group may span frames."""
    held: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), len(frame)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if held and tuple(keys[a]) != last:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(frame.iloc[a:b])
            last = tuple(keys[a])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


GROUP = ["bucket", "i", "j"]


def _possible_pairs(similarity: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per group: its members that may be similar to one of another component, and these pairs, packed in the first row."""
    least = least_estimate(similarity)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(frames, GROUP):
            root = group["root"].to_numpy()
            if (root == root[0]).all():
                continue
            first, block = group.iloc[0], group["block"].to_numpy()
            bits = np.stack(group["bits"].to_numpy()).view(np.uint64)
            bands = np.stack(group["bands"].to_numpy())
            pairs = []
            for x in np.flatnonzero(block == first["i"]):
                others = np.flatnonzero((root != root[x]) & (block == first["j"]))
                others = others[others > x] if first["i"] == first["j"] else others
                differ = bits[others] ^ bits[x]
                differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1)
                others = others[((1 - differ / NUM_HASHES) - CHANCE) / (1 - CHANCE) >= least]
                # A pair that shares several buckets is compared in the first of them only.
                shared = bands[others] == bands[x]
                others = others[bands[x][shared.argmax(axis=1)] == first["bucket"]] if len(others) else others
                pairs.append(np.stack([np.full(len(others), x), others], axis=1))
            pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
            if len(pairs):
                used, packed = np.unique(pairs, return_inverse=True)
                out = group.iloc[used][[*GROUP, "node"]].assign(at=np.arange(len(used)), pairs=None)
                out.iat[0, out.columns.get_loc("pairs")] = packed.reshape(-1, 2).astype(np.uint32).tobytes()
                yield out

    return find


def _links_within(similarity: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The pairs of each group that the full sets confirm."""
    percent = round(similarity * 100)

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(frames, GROUP):
            group = group.sort_values("at")
            nodes, sets = group["node"].to_numpy(), group["shingles"].to_list()
            sizes = np.array([len(s) for s in sets])
            pairs = np.frombuffer(group["pairs"].iloc[0], np.uint32).reshape(-1, 2).astype(np.int64)
            cuts = np.flatnonzero(np.diff(pairs[:, 0])) + 1
            for part in np.split(pairs, cuts):
                x, others = part[0, 0], part[:, 1]
                own = np.sort(sets[x])
                theirs = np.concatenate([sets[o] for o in others])
                hit = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                common = np.add.reduceat(hit.astype(np.int64), np.r_[0, np.cumsum(sizes[others])[:-1]])
                near = others[common * 100 >= (sizes[x] + sizes[others] - common) * percent]
                if len(near):
                    yield pd.DataFrame({"a": nodes[x], "b": nodes[near]})

    return confirm


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: the component of near-duplicates that it belongs to.

    Words are separated by ASCII white space, A-Z in lower case.  A text is the set of its
    distinct runs of ``width`` words; a text of fewer words is one run.  Texts whose sets
    have a Jaccard similarity of at least ``similarity`` (compared in whole percents) are
    linked.  Null texts and texts without words are linked with nothing.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable over links),
    ``kept`` (doc_id = component_id), ``text_hash`` and ``first``, which is true for exactly one row of
    each component: one of those with the smallest id, null last.  A row whose id is null forms no
    component id unless all ids of its component are null.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    kind = source.schema["doc_id"].dataType.simpleString()
    sketches = row_ids(
        source.mapInArrow(
            _sketches(width),
            f"doc_id {kind}, text_hash long, n_shingles long, set_key binary, bands array<long>, bits array<long>",
        )
    )
    # Equal sets are one node, named after their first row.
    firsts = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("_row").alias("_row"))
    nodes = sketches.join(firsts.select("_row"), "_row").withColumnRenamed("_row", "node")
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(sizes, "bucket"))

    known = nodes.join(members.select("node").distinct(), "node")
    known = stored(known.select("node", "doc_id", "text_hash", "bands", "bits"))
    wanted = known.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    matches = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    texts = source.join(wanted, matches).select("node", "text")
    sets = stored(texts.mapInArrow(_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]))

    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("b"))
    pairs = members.join(hubs, "bucket").select(F.col("node").alias("a"), "b").where("a <> b").distinct()
    bits = known.select(F.col("node").alias("a"), F.col("bits").alias("_a"))
    likely = pairs.join(bits, "a").join(bits.toDF("b", "_b"), "b")
    likely = likely.where(estimated("_a", "_b") >= F.lit(float(least_estimate(similarity)))).select("a", "b")
    links = stored(_confirmed(likely, sets, similarity))
    roots = components(links)

    rooted = members.join(roots, "node", "left").select("bucket", "size", "node", F.coalesce("root", "node").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low <> _high")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    blocks = (
        rooted.join(mixed, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("bucket", F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"), "block", "node", "root")
    )
    grouped = blocks.join(known.select("node", "bands", "bits"), "node").repartition(*GROUP).sortWithinPartitions(*GROUP)
    possible = grouped.mapInPandas(_possible_pairs(similarity), "bucket long, i int, j int, node long, at int, pairs binary")
    late = (
        possible.join(sets, "node").repartition(*GROUP).sortWithinPartitions(*GROUP)
        .mapInPandas(_links_within(similarity), "a long, b long")
    )
    late = stored(late)
    if not late.isEmpty():
        # The late links join components found before.
        def root_of(end: str) -> DataFrame:
            return roots.toDF(end, f"_{end}")

        ends = late.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
        joined = components(ends.select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
        alone = joined.select("node", F.col("node").alias("root")).join(roots, "node", "left_anti")
        merged = roots.union(alone).join(joined.toDF("root", "_next"), "root", "left")
        roots = stored(merged.select("node", F.coalesce("_next", "root").alias("root")))

    named = firsts.withColumnRenamed("_row", "node").join(roots, "node", "left")
    named = named.select("set_key", F.coalesce("root", "node").alias("root"))
    rows = sketches.select("doc_id", "n_shingles", "text_hash", "set_key", "_row").join(named, "set_key", "left")
    rows = stored(rows.withColumn("root", F.coalesce("root", "_row")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    smallest = rows.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("_n"), F.min(order)["_row"].alias("_first")
    ).where("_n > 1")
    return rows.join(smallest, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("_n").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("_n").isNull()).alias("kept"),
        "text_hash",
        F.coalesce(F.col("_row") == F.col("_first"), F.lit(True)).alias("first"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents that stay, one of each component, with all their columns."""
    return keep_rows(docs, near_duplicates(docs, width, similarity).where("first"), "doc_id", "text")
