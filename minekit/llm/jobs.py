"""The operators applied to a folder of Parquet tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.llm import (
    bpe, exact_dedup, lexical_search, near_dedup, neighbours, packing, page_text, quality, secrets, sharding, token_files, url_filter,
)
from minekit.sources.tables import load_table
from minekit.workspace import checkpoint_root

SHARDS = 24
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is stored among 24 equal shards, and where it would be among 25."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.assign_shards(docs, sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, as components."""
    found = near_dedup.near_duplicates(load_table(spark, data_dir, "documents"), width=2, similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of what they decode to; TOKENIZER_DIR names the default tokenizer's folder."""
    spec = bpe.read_tokenizer(tokenizer or os.environ["TOKENIZER_DIR"])
    return bpe.encode_texts(load_table(spark, data_dir, "documents"), spec, digests=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a third of all ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = load_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, and by which rule."""
    return url_filter.judge_pages(load_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return page_text.main_text(load_table(spark, data_dir, "pages"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in documents that look like keys, and which of them are secrets; values are shown as digests."""
    found = secrets.scan(load_table(spark, data_dir, "documents"))
    shown = F.concat(F.substring("value", F.lit(1), F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))), F.lit("..."))
    return found.select("doc_id", "ordinal", shown.alias("begins"), F.length("value").alias("length"), F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), "score", "secret")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 8,192 characters."""
    return packing.pack(load_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids lie in files written below the checkpoint folder, as read back from these."""
    spec = bpe.read_tokenizer(tokenizer or os.environ["TOKENIZER_DIR"])
    folder = f"{checkpoint_root(spark)}/minekit/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(load_table(spark, data_dir, "documents"), spec, folder, end_id=2)
    return token_files.read_token_files(spark, folder, digests=True)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that best match the terms of each benchmark item."""
    return lexical_search.search(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
