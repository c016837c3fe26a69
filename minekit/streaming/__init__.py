"""Structured Streaming upkeep of mined results.

Each stream reads a table as it grows (a folder of Parquet files, one
micro-batch per file or more), and keeps its result in a written table
that ``foreachBatch`` merges every micro-batch into:

* :func:`item_support_stream`      running basket counts per checkout item;
* :func:`member_signature_stream`  MinHash signature of each member's latest
  valid watch-history line;
* :func:`current_ratings_stream`   the current rating per (member, film).

Exactly once.  Spark's checkpoint records which input each micro-batch
read; the result table is versioned by batch id (``state/v=<id>``), and a
batch whose version is already complete is skipped, so a batch replayed
after a failure is never applied twice.  The final state does not depend
on how the input is cut into micro-batches, because every merge is an
associative aggregate.
"""

__all__ = []
