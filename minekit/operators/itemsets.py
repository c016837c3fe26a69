"""Exact frequent itemset mining: Apriori, SON and FP-growth as table operators.

A basket table has an ``items ARRAY<STRING>`` column; items are compared
exactly as written.  With ``N`` baskets and relative support ``s`` the
threshold is ``t = ceil(s*N)`` computed in double precision, and a set is
frequent when at least ``t`` baskets contain it.  Repeated baskets each
count; sets contained in no basket are never returned.

Level-wise mining without collecting.  Level ``k`` keeps, for every
basket and every frequent ``(k-1)``-set it contains, one *frontier* row
``(set, tail)`` whose ``tail`` holds the basket's frequent items that sort
after the set's last item.  Extending a row by each tail item enumerates
exactly the ``k``-sets of that basket whose prefix is frequent, with no
join back to the baskets: one narrow explode, a filter against the
Apriori candidates (broadcast when their count is small, a shuffle join
otherwise), and one grouped count with map-side partial aggregation.
Hot items and hot sets therefore cost one partial row per map task rather
than one task holding the whole group.  Every finished level is written
below a state folder, which cuts the lineage and lets a stopped run resume
at the next level.

SON chunks.  The same engine runs with a group column: counts are kept per
``(chunk, set)`` and a set is locally frequent in chunk ``c`` when
``count_c * N >= t * n_c`` in exact integers, so the result of SON does
not depend on how the baskets are chunked.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit import workspace
from minekit.functions.arrays import sorted_set
from minekit.operators.pairs import pairs_sharing_key, spread

# Largest table, in bytes of its text, broadcast to every task as a join side.
BROADCAST_BYTES = 64 << 20


def support_threshold(s: float, n_baskets: int) -> int:
    """``ceil(s * N)`` computed in double precision, as the support test uses it."""
    return int(math.ceil(float(s) * float(n_baskets)))


def _maybe_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is within ``limit`` bytes."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def _anchored(baskets: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``sets`` plus ``_anchor``, the item of the array ``column`` that the fewest of ``baskets (items)`` hold.

    A basket is held against the sets anchored on its items, so frequent
    items bring few sets together.  Sets without any item of a basket are dropped.
    """
    counts = baskets.select(F.explode("items").alias("_item")).groupBy("_item").agg(F.count("*").alias("_n"))
    items = sets.select(column, F.explode(column).alias("_item")).join(counts, "_item")
    return sets.join(items.groupBy(column).agg(F.min(F.struct("_n", "_item"))["_item"].alias("_anchor")), column)


def _basket_sets(baskets: DataFrame, group: Column | None = None) -> DataFrame:
    """``(_grp, items)`` with items as a sorted set; one row per basket."""
    grp = group if group is not None else F.lit(0).cast("bigint")
    return baskets.select(grp.alias("_grp"), sorted_set(F.col("items")).alias("items"))


def frequent_items(baskets: DataFrame, s: float, n_baskets: int | None = None) -> DataFrame:
    """First Apriori level: ``(item, support)`` for items in at least ``t`` baskets.

    An item repeated within a basket counts once.
    """
    n = baskets.count() if n_baskets is None else n_baskets
    t = support_threshold(s, n)
    counts = (
        baskets.select(F.explode(sorted_set(F.col("items"))).alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("support"))
    )
    return counts.where(F.col("support") >= F.lit(t))


def candidate_itemsets(frequent: DataFrame, k: int, prune: bool = False, group_col: str | None = None) -> DataFrame:
    """Sets of exactly ``k`` items that are the union of two frequent ``(k-1)``-sets.

    ``frequent`` holds ``items`` (sets of size ``k-1``).  Two sets have a
    union of size ``k`` exactly when they share ``k-2`` items, so each set
    is exploded into its ``(k-2)``-subsets (the set minus one item) and the
    table is equi-joined with itself on that subset; the two dropped items
    complete the candidate.  For ``k = 2`` the subset is empty and the
    result is every pair of frequent items.  ``prune`` also removes
    candidates having an infrequent ``(k-1)``-subset (classic Apriori-gen).
    With ``group_col`` the sets of each group are combined separately.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    grp = [group_col] if group_col else []
    sets = frequent.select(*grp, sorted_set(F.col("items")).alias("items")).where(F.size("items") == k - 1)
    dropped = sets.select(*grp, F.posexplode("items").alias("_pos", "_drop"), "items").select(
        *grp,
        F.filter("items", lambda x, i: i != F.col("_pos")).alias("_rest"),
        "_drop",
    )
    if k == 2:
        # All pairs of a group's items; they share the empty rest, so the pairs are made in blocks.
        single = sets.select(*grp, F.lit(0).alias("_all"), F.element_at("items", 1).alias("_item")).distinct()
        return pairs_sharing_key(single, [*grp, "_all"], "_item").select(*grp, F.array("a", "b").alias("items"))
    left = dropped.select(*grp, "_rest", F.col("_drop").alias("_x"))
    right = dropped.select(*grp, "_rest", F.col("_drop").alias("_y"))
    pairs = left.join(right, [*grp, "_rest"]).where(F.col("_x") < F.col("_y"))
    cands = pairs.select(*grp, F.array_sort(F.concat("_rest", F.array("_x", "_y"))).alias("items")).distinct()
    if not prune:
        return cands
    subsets = cands.select(*grp, "items", F.posexplode("items").alias("_pos", "_drop")).select(
        *grp, "items", F.filter("items", lambda x, i: i != F.col("_pos")).alias("_sub")
    )
    known = sets.select(*grp, F.col("items").alias("_sub")).withColumn("_hit", F.lit(1))
    checked = subsets.join(known, [*grp, "_sub"], "left")
    return (
        checked.groupBy(*grp, "items")
        .agg(F.count("_hit").alias("_hits"))
        .where(F.col("_hits") == F.lit(k))
        .select(*grp, "items")
    )


def count_support(baskets: DataFrame, candidates: DataFrame, max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Second SON pass: ``(items, support)`` = baskets containing every item of a candidate.

    Each candidate is anchored on its rarest item.  Baskets are exploded into
    ``(item, basket)`` rows and joined to the candidates on the anchor; the
    residual predicate checks that the basket holds the other items.  When
    the candidates are few they are broadcast and the whole pass is one map
    stage plus a partially aggregated count; otherwise the candidates are
    shuffle-joined.  Candidates found in no basket yield no row; no
    threshold is applied.
    """
    cands = candidates.select(sorted_set(F.col("items")).alias("items")).distinct()
    b = baskets.select(sorted_set(F.col("items")).alias("items"))
    cands = _anchored(b, cands, "items").withColumnRenamed("items", "_cand")
    cands = _maybe_broadcast(cands, limit=max_broadcast_bytes)
    b = b.withColumnRenamed("items", "_basket")
    exploded = b.select("_basket", F.explode("_basket").alias("_anchor"))
    hits = exploded.join(cands, "_anchor").where(
        F.forall("_cand", lambda x: F.array_contains(F.col("_basket"), x))
    )
    return hits.groupBy(F.col("_cand").alias("items")).agg(F.count("*").alias("support"))


def filter_by_support(counts: DataFrame, s: float, n_baskets: int) -> DataFrame:
    """Rows of ``counts`` with ``support >= ceil(s*N)`` (inclusive, doubles)."""
    return counts.where(F.col("support") >= F.lit(support_threshold(s, n_baskets)))


# ----------------------------------------------------------------------------
# Level-wise engine shared by Apriori and SON's first pass.


def _need_column(s: float, n: int, chunk_sizes: DataFrame | None) -> tuple[DataFrame | None, Column]:
    """The smallest count that passes, globally or per chunk."""
    t = support_threshold(s, n)
    if chunk_sizes is None:
        return None, F.lit(max(t, 1)).cast("bigint")
    need = F.expr(f"CAST((CAST({t} AS DECIMAL(38,0)) * _n_c + ({n} - 1)) div {max(n, 1)} AS BIGINT)")
    return chunk_sizes.select("_grp", F.greatest(need, F.lit(1)).alias("_need")), F.col("_need")


def _levelwise(
    spark: SparkSession,
    sets: DataFrame,
    s: float,
    n: int,
    state_dir: str,
    chunked: bool,
    max_size: int | None = None,
) -> DataFrame:
    """Mine every frequent set; returns ``(_grp, items, size, support)`` read from ``state_dir``.

    ``sets`` holds ``(_grp, items)`` with sorted distinct items.  Level ``k``
    is stored as ``level=<k>/frequent`` and ``level=<k>/frontier``; a
    complete level found there is reused instead of recomputed.
    """
    chunk_sizes = None
    if chunked:
        chunk_sizes = sets.groupBy("_grp").agg(F.count("*").alias("_n_c"))
    need_table, need = _need_column(s, n, chunk_sizes)

    def passing(counts: DataFrame) -> DataFrame:
        if need_table is not None:
            counts = counts.join(_maybe_broadcast(need_table), "_grp")
        return counts.where(F.col("support") >= need).select("_grp", "items", "support")

    def level_path(k: int, part: str) -> str:
        return f"{state_dir}/level={k}/{part}"

    def done(k: int) -> bool:
        return workspace.is_complete(spark, level_path(k, "frontier"))

    # Level 1: frequent single items, then one frontier row per (basket, frequent item).
    if done(1):
        freq = spark.read.parquet(level_path(1, "frequent"))
    else:
        singles = sets.select("_grp", F.explode("items").alias("item"))
        counts = singles.groupBy("_grp", "item").agg(F.count("*").alias("support"))
        counts = counts.select("_grp", F.array("item").alias("items"), "support")
        freq = workspace.write_table(passing(counts).withColumn("size", F.lit(1)), level_path(1, "frequent"))
        # A basket of average length holds at most 1/s of them, so a group's frequent items stay few at any number of baskets.
        items = freq.select("_grp", F.element_at("items", 1).alias("item"))
        known = items.groupBy("_grp").agg(F.collect_set("item").alias("_known"))
        kept = sets.join(_maybe_broadcast(known), "_grp").select(
            "_grp", F.array_sort(F.array_intersect("items", "_known")).alias("items")
        )
        frontier = kept.select("_grp", F.posexplode("items").alias("_pos", "_item"), "items").select(
            "_grp",
            F.array("_item").alias("items"),
            F.slice("items", F.col("_pos") + 2, F.greatest(F.size("items") - F.col("_pos") - 1, F.lit(0))).alias(
                "tail"
            ),
        )
        workspace.write_table(frontier.where(F.size("tail") > 0), level_path(1, "frontier"))

    k = 1
    levels = [1]
    while True:
        if max_size is not None and k >= max_size:
            break
        if not done(k):
            raise RuntimeError(f"level {k} is incomplete in {state_dir}")
        freq_k = spark.read.parquet(level_path(k, "frequent"))
        if freq_k.limit(1).count() == 0:
            break
        nxt = k + 1
        if not done(nxt):
            frontier = spread(spark.read.parquet(level_path(k, "frontier")))
            grown = frontier.select(
                "_grp", "items", F.posexplode("tail").alias("_pos", "_item"), "tail"
            ).select(
                "_grp",
                F.concat("items", F.array("_item")).alias("items"),
                F.slice("tail", F.col("_pos") + 2, F.greatest(F.size("tail") - F.col("_pos") - 1, F.lit(0))).alias(
                    "tail"
                ),
            )
            if nxt > 2:
                cands = candidate_itemsets(freq_k, nxt, prune=True, group_col="_grp")
                grown = grown.join(_maybe_broadcast(cands), ["_grp", "items"], "left_semi")
            counts = grown.groupBy("_grp", "items").agg(F.count("*").alias("support"))
            freq_next = workspace.write_table(
                passing(counts).withColumn("size", F.lit(nxt)), level_path(nxt, "frequent")
            )
            keep = _maybe_broadcast(freq_next.select("_grp", "items"))
            extendable = grown.where(F.size("tail") > 0).join(keep, ["_grp", "items"], "left_semi")
            workspace.write_table(extendable, level_path(nxt, "frontier"))
        k = nxt
        levels.append(k)

    parts = [spark.read.parquet(level_path(i, "frequent")) for i in levels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("_grp", "items", F.col("size").cast("int").alias("size"), "support")


def _state_dir(spark: SparkSession, state_dir: str | None, kind: str) -> str:
    if state_dir is not None:
        return state_dir
    return f"{workspace.checkpoint_root(spark)}/minekit/{kind}/run-{uuid.uuid4().hex}"


def apriori(
    baskets: DataFrame,
    s: float,
    state_dir: str | None = None,
    max_size: int | None = None,
    n_baskets: int | None = None,
) -> DataFrame:
    """Every frequent set of every size: ``(items, size, support)``.

    Levels ``k = 1, 2, ...`` grow only frequent sets until a level is
    empty.  Each finished level is persisted under ``state_dir`` (a fresh
    folder below the checkpoint directory when not given), so a rerun with
    the same ``state_dir`` resumes at the next level.
    """
    spark = baskets.sparkSession
    n = baskets.count() if n_baskets is None else n_baskets
    sets = _basket_sets(baskets)
    out = _levelwise(spark, sets, s, n, _state_dir(spark, state_dir, "apriori"), False, max_size)
    return out.select("items", "size", "support")


def son_candidates(
    baskets: DataFrame,
    s: float,
    chunk: Column | str,
    state_dir: str | None = None,
    n_baskets: int | None = None,
) -> DataFrame:
    """SON's first pass: sets locally frequent in at least one chunk, as ``(items)``.

    ``chunk`` names (or computes) each basket's chunk.  A set is locally
    frequent in chunk ``c`` when ``count_c >= 1`` and
    ``count_c * N >= t * n_c`` in exact integers; every globally frequent
    set is therefore found, for any chunking.
    """
    spark = baskets.sparkSession
    n = baskets.count() if n_baskets is None else n_baskets
    grp = F.col(chunk) if isinstance(chunk, str) else chunk
    sets = _basket_sets(baskets, F.xxhash64(grp))
    out = _levelwise(spark, sets, s, n, _state_dir(spark, state_dir, "son"), True)
    return out.select("items").distinct()


def default_chunks(s: float, n_baskets: int, per_chunk_threshold: int = 200) -> int:
    """How many chunks SON uses: enough that each local threshold stays near
    ``per_chunk_threshold`` baskets, so no chunk degenerates to threshold 1."""
    t = support_threshold(s, n_baskets)
    return max(1, t // per_chunk_threshold)


def frequent_itemsets(
    baskets: DataFrame,
    s: float,
    method: str = "fpgrowth",
    chunk: Column | str | None = None,
    state_dir: str | None = None,
    n_baskets: int | None = None,
) -> DataFrame:
    """Exact frequent item sets ``(items, support)`` by SON or FP-growth.

    ``'son'``: first pass :func:`son_candidates` over ``chunk`` (by default
    baskets are hashed into :func:`default_chunks` chunks), second pass
    :func:`count_support`, then :func:`filter_by_support`.
    ``'fpgrowth'``: Spark ML's parallel FP-growth, whose minimum count is the
    same ``ceil(s*N)``.  Both return the same rows.
    """
    n = baskets.count() if n_baskets is None else n_baskets
    sets = baskets.select(sorted_set(F.col("items")).alias("items"))
    if method == "fpgrowth":
        from pyspark.ml.fpm import FPGrowth

        model = FPGrowth(itemsCol="items", minSupport=float(s)).fit(sets)
        found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support"))
        return filter_by_support(found, s, n)
    if method == "son":
        if chunk is None:
            chunk = F.pmod(F.xxhash64(*baskets.columns), F.lit(default_chunks(s, n)))
        spark = baskets.sparkSession
        root = _state_dir(spark, state_dir, "frequent_itemsets")
        cands = son_candidates(baskets, s, chunk, state_dir=f"{root}/son", n_baskets=n)
        cands = workspace.write_table(cands, f"{root}/candidates")
        return filter_by_support(count_support(sets, cands), s, n)
    raise ValueError(f"unknown method {method!r}; use 'son' or 'fpgrowth'")


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``X -> Y`` from frequent sets ``(items, support)``.

    For each frequent set ``S`` of at least two items and each nonempty
    proper subset ``X``, ``Y = S - X``: confidence = support(S)/support(X),
    lift = confidence * N / support(Y).  Subsets are enumerated by bit masks
    inside each row; supports of ``X`` and ``Y`` come from equi-joins with
    the frequent sets (every subset of a frequent set is frequent).
    """
    sets = itemsets.select(sorted_set(F.col("items")).alias("items"), "support")
    multi = sets.where(F.size("items") >= 2)
    masks = multi.select(
        "items",
        F.col("support").alias("_sup_s"),
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("_mask"),
    )
    split = masks.select(
        F.filter("items", lambda x, i: F.col("_mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0).alias("antecedent"),
        F.filter("items", lambda x, i: F.col("_mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) == 0).alias("consequent"),
        "_sup_s",
    )
    sup_x = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("_sup_x"))
    sup_y = sets.select(F.col("items").alias("consequent"), F.col("support").alias("_sup_y"))
    rules = split.join(sup_x, "antecedent").join(sup_y, "consequent")
    confidence = F.col("_sup_s").cast("double") / F.col("_sup_x").cast("double")
    rules = rules.select(
        "antecedent",
        "consequent",
        F.col("_sup_s").alias("support"),
        confidence.alias("confidence"),
        (confidence * F.lit(float(n_baskets)) / F.col("_sup_y").cast("double")).alias("lift"),
    )
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The columns of ``baskets (items, ...)`` but the items, plus ``item, confidence, n_rules``: what rules suggest to each basket.

    A rule with a single consequent suggests it to every basket that holds the whole
    antecedent and lacks the consequent.  ``confidence`` is the highest among the
    ``n_rules`` rules that suggest the item.  Equal baskets are looked at once and each get their own rows.
    """
    others = [c for c in baskets.columns if c != "items"]
    held = baskets.select(*others, sorted_set(F.col("items")).alias("items"))
    sets = held.select("items").distinct()
    single = rules.where(F.size("consequent") == 1).select("antecedent", F.element_at("consequent", 1).alias("item"), "confidence")
    hits = sets.select("items", F.explode("items").alias("_anchor")).join(_anchored(sets, single, "antecedent"), "_anchor").where(
        F.forall("antecedent", lambda x: F.array_contains(F.col("items"), x)) & ~F.array_contains("items", F.col("item"))
    )
    found = hits.groupBy("items", "item").agg(F.max("confidence").alias("confidence"), F.count("*").alias("n_rules"))
    return held.join(found, "items").select(*others, "item", "confidence", "n_rules")


def itemset_size_summary(itemsets: DataFrame) -> DataFrame:
    """``(size, n_sets, max_support)`` per set size of mined item sets."""
    return (
        itemsets.groupBy(F.size("items").cast("int").alias("size"))
        .agg(F.count("*").alias("n_sets"), F.max("support").alias("max_support"))
    )
