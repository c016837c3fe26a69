"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last keep the columns of documents.
The last one gives the training sequences themselves, as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minekit.llm import bpe, exact_dedup, near_dedup, packing, quality, secrets, token_files
from minekit.sources.tables import load_table
from minekit.workspace import is_complete, job_dir, write_table

SEQUENCE = 2_048
END = "<|endoftext|>"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is more likely good than not, learnt from the labelled ones."""
    labels = load_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_dedup.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of keys and tokens."""
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of ``SEQUENCE`` tokens: each row is a piece of a document with its token ids, in its place.

    The tokenizer lies in the folder that TOKENIZER_DIR names.  An end token follows each document.
    """
    spec = bpe.read_tokenizer(os.environ["TOKENIZER_DIR"])
    tokens = token_files.with_token_ids(docs.select("doc_id", "source", "text"), spec, Tokenizer.from_str(spec).token_to_id(END))
    return packing.pack(tokens, SEQUENCE, text="ids").withColumnRenamed("piece", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``.

    Each stage's result is kept below the shared checkpoint folder, as a table named after the stage.  A run that was stopped goes on
    after its last complete stage, unless the tables or the library have changed.
    """
    folder = job_dir(spark, "corpus", ["documents", "labels"], data=data_dir)
    docs = load_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        if not is_complete(spark, path):
            write_table(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
    return docs
