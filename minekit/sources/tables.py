"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir`` as ``<name>.parquet``.

    Nothing is read until an action runs, so column pruning and filters of
    the calling query reach the Parquet scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
