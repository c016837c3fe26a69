"""minekit: data-mining operators for Spark DataFrames.

The library mines large tables with Spark's own joins, aggregates, windows
and array functions:

* ``minekit.sources``   readers of raw line feeds (coordinate text, checkout
  lines, watch histories, rating exports) and writers of the text outputs.
* ``minekit.functions`` column expressions shared by the operators (strict
  integer parsing, CSV quoting, dot products, set similarity).
* ``minekit.operators`` DataFrame-in, DataFrame-out operators: sparse matrix
  product, Apriori/SON/FP-growth itemset mining, MinHash banding, UV and ALS
  factorization, current-rating upkeep.
* ``minekit.plans``     ready-made jobs that read a folder of Parquet tables
  and answer one question each.
* ``minekit.streaming`` Structured Streaming upkeep of the same results.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
