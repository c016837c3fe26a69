"""Ranked search of documents by the terms of given items, scoring equal bags of terms once.

Only terms of the items matter to a score, and of a document's length only its rounded weight m.  Documents with
the same counts of these terms and the same m form a class: they are grouped by a hash of both, and both are compared in
full.  Each class is scored once for each item.  The documents of the best classes follow in ascending order of id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from minekit.llm.skew import row_ids, stored

# Items are searched in blocks with about so many terms in all (but whole items); each block reads the documents once.
TERMS_PER_BLOCK = 200_000

# Terms are runs of digits, letters and all characters beyond ASCII; only A-Z have a lower case here.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes),
weights AS (SELECT doc_id, 50 + (50 * n * n_docs) // n_terms AS m FROM sizes, totals),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
terms AS (
  SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
  FROM wanted JOIN terms USING (term) JOIN counts USING (term) JOIN weights USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def terms(text: pa.Scalar) -> list[bytes]:
    """The terms of one text, in order, in UTF-8; none for a null."""
    return text.as_buffer().to_pybytes().translate(TERM_BYTES).split() if text.is_valid else []


def item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id, term``, each pair once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(set(terms(t))) for t in batch.column(1)]
            at = np.repeat(np.arange(len(found)), list(map(len, found)))
            columns = [batch.column(0).take(pa.array(at)), pa.array([t for f in found for t in f], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "term"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(split, f"item_id {kind}, term binary").distinct()


def bags(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """``doc_id, n, bag`` for each text with a term: how many terms it has, and the number and count of those in ``vocabulary``.

    A bag holds pairs of unsigned 32-bit integers, ascending.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for whole in batch.column(1):
                words = terms(whole)
                counts = Counter(map(known.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(np.array(sorted(counts.items()), "<u4").tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "bag"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(count, "doc_id long, n long, bag binary").where("n > 0")


def pairs_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all pairs in a column of bags the row, the term and its count."""
    whole = [b.as_py() for b in column]
    pairs = np.frombuffer(b"".join(whole), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(whole)), [len(b) // 8 for b in whole]), pairs[:, 0], pairs[:, 1]


def document_counts(classes: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            row, term, _ = pairs_in(batch.column(0))
            np.add.at(total, term, batch.column(1).to_numpy()[row])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for term, n in classes.select("bag", "size").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def best_classes(classes: DataFrame, wanted: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """``item, class, first, score``: for each item the k best classes of each task, equal scores by their smallest document id.

    ``wanted`` holds the terms of each item.
    """
    shared = classes.sparkSession.sparkContext.broadcast((wanted, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = [np.zeros((3, 0), np.int64)] * len(wanted)  # class, first, score
        for batch in batches:
            row, term, tf = pairs_in(batch.column(0))
            order = np.argsort(term, kind="stable")
            row, term, tf = row[order], term[order], tf[order]
            m, first, number = (batch.column(c).to_numpy() for c in (1, 2, 3))
            parts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
            bounds = np.searchsorted(term, np.arange(len(weights) + 1))
            for item, terms_of_item in enumerate(wanted):
                scores = np.zeros(len(batch), np.int64)
                for a, b in zip(bounds[terms_of_item].tolist(), bounds[terms_of_item + 1].tolist(), strict=True):
                    scores[row[a:b]] += parts[a:b]  # a term occurs once in a row
                least = best[item][2].min() if best[item].shape[1] == k else 1
                at = np.flatnonzero(scores >= least)
                if len(at) > k:
                    at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
                if len(at):
                    both = np.concatenate([best[item], np.stack([number[at], first[at], scores[at]])], axis=1)
                    best[item] = both[:, np.lexsort((both[1], -both[2]))[:k]]
        item = np.repeat(np.arange(len(best)), np.array([b.shape[1] for b in best], np.int64))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *best], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(item), *map(pa.array, columns)], ["item", "class", "first", "score"])

    chosen = classes.where("first is not null").select("bag", "m", "first", F.col("_row"))
    return chosen.mapInArrow(score, "item long, class long, first long, score long")


def search_block(docs: DataFrame, wanted: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """``item_id, rank, doc_id, score`` for the items in ``wanted (item_id, term)``, which a worker can hold."""
    rows = wanted.collect()
    vocabulary = {term: number for number, term in enumerate(sorted({bytes(term) for _, term in rows}))}
    of_item: dict[object, list[int]] = {}
    for item, term in rows:
        of_item.setdefault(item, []).append(vocabulary[bytes(term)])
    found = stored(bags(docs, vocabulary, doc_id, text))
    n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    m = F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms}L")
    members = found.where(F.length("bag") > 0).select("doc_id", "bag", m.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    same = ["hash", "bag", "m"]
    classes = row_ids(members.groupBy(*same).agg(F.count("*").alias("size"), F.min("doc_id").alias("first")))
    counts = document_counts(classes, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
    scored = best_classes(classes, [np.array(t) for t in of_item.values()], weights, k)
    in_item = Window.partitionBy("item")
    best = stored(
        scored.withColumn("_at", F.row_number().over(in_item.orderBy(F.desc("score"), "first"))).where(F.col("_at") <= k).select("item", "class", "score")
    )
    # Each class of the result gives its first k documents, whatever its size, and only then meets the items.
    chosen = classes.join(best.select(F.col("class").alias("_row")).distinct(), "_row").select(*same, F.col("_row").alias("class"))
    first = members.where("doc_id is not null").join(chosen, same).select("class", "doc_id")
    first = first.withColumn("_at", F.row_number().over(Window.partitionBy("class").orderBy("doc_id"))).where(F.col("_at") <= k)
    ranked = best.join(first, "class").withColumn("rank", F.row_number().over(in_item.orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    schema = StructType([StructField("item", LongType()), wanted.schema["item_id"]])
    names = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(of_item)), schema))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` documents that score highest, above 0, equal scores by ascending id.

    A term's weight falls with the share of documents that hold it; a document's score adds, for each
    distinct term of the item, the weight times a count that levels off, the sooner the longer the document is.  All
    numbers are integers.  Rows with one ``item_id`` are one item.  Texts without terms, nulls included, count as no document and find
    nothing.  A document without an id counts but is not returned.  Each row of ``docs`` is a document, repeated ones too.
    """
    wanted = stored(item_terms(items, item_id, item_text))
    blocks = max(1, -(-wanted.count() // TERMS_PER_BLOCK))
    found = []
    for block in range(blocks):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found.append(search_block(docs, chosen, k, doc_id, text))
    return reduce(DataFrame.unionByName, found)
