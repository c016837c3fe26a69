"""Near-duplicate documents by word-shingle Jaccard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import similarity as sim
from minekit.operators.pairs import pairs_sharing_key, spread
from minekit.sources.tables import load_table
from minekit.workspace import stored

SHINGLE_WORDS = 5
# 20 bands of 5 positions: a pair with Jaccard 0.9 collides in some band
# with probability above 0.9999, one with Jaccard 0.5 with probability 0.47.
NUM_HASHES, BANDS = 100, 20
MIN_JACCARD = 0.8


def with_shingles(df: DataFrame, text: str = "text", out: str = "shingles", width: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` plus the distinct sequences of ``width`` consecutive words of ``text``.

    Words are maximal runs of non-white-space characters, compared exactly.
    A text of 1 to ``width - 1`` words is one shingle; an empty or null
    text has none.  A shingle is its words joined by one space, which is
    unambiguous because words hold no white space.  The words are split in
    their own projection, so the per-shingle lambda reads a column instead
    of splitting the text again for every shingle.  Words are taken one by one, as ``slice`` would copy all words each time.
    """
    staged = df.withColumn("_words", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"(?U)\S+"), 0))
    n = F.size("_words")
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(n - width, F.lit(0))),
        lambda i: F.concat_ws(" ", *(F.get("_words", i + j) for j in range(width))),
    )
    shingles = F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(windows))
    return staged.withColumn(out, shingles).drop("_words")


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, min_jaccard: float = MIN_JACCARD, seed: int = 17
) -> DataFrame:
    """``(doc_a, doc_b, jaccard)`` for document pairs whose shingle sets have Jaccard >= ``min_jaccard``.

    Shingles are kept as 64-bit hashes, one array for each document.  Documents with equal sets are searched once, as the smallest
    of their ids.  Pairs are found by banded MinHash signatures, for which each shingle is hashed once, and
    confirmed with the Jaccard of the whole sets by the task that gets the sets of a bucket.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    hashes = F.array_sort(F.transform("shingles", lambda x: F.xxhash64(x)))
    # Whole texts are only dealt anew if they would leave cores idle.
    dealt = docs if docs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism else spread(docs)
    sets = stored(with_shingles(dealt).select(F.col("doc_id").alias("id"), hashes.alias("items"))).where(F.size("items") > 0)
    keyed = sets.select("id", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("set"))
    first = keyed.groupBy("set").agg(F.min("id").alias("first"))
    owners = stored(keyed.join(first, "set").select("id", "first"))

    scored = sim.scored_candidates_of_long_sets(sets, NUM_HASHES, BANDS, seed, only=owners.where("id = first"))
    near = scored.where(F.col("jaccard") >= F.lit(min_jaccard))
    different = near.join(owners.toDF("_x", "a"), "a").join(owners.toDF("_y", "b"), "b")
    equal = pairs_sharing_key(owners, ["first"])
    return different.select(F.least("_x", "_y").alias("doc_a"), F.greatest("_x", "_y").alias("doc_b"), "jaccard").union(
        equal.select("a", "b", F.lit(1.0))
    )
