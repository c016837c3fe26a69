"""A quality score for whole texts: random-indexing word vectors and a small calibrated network.

Every word has two tokens: the word itself and its form (letters, digits and
marks, runs of one class written once, and whether the word repeats the one before).  A token's
index vector is sparse and random, drawn from its hash.  Its word vector adds what it
gathers from the whole corpus: the index vectors of the forms next to it.  A text is the
mean of its tokens' vectors.  A network of two layers, fitted on a bounded
sample of labelled texts, scores that mean; a temperature calibrates it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.llm.words import BASE, LOWER, WHITE, hash_runs, joined, mix, portions

BUCKETS = 1 << 14  # word vectors kept: half for words, half for forms
SIZE = 48
NONZERO = 4
HIDDEN = 24
MAX_LABELLED = 10_000

# Lower-case letters and all bytes beyond ASCII are one class, capitals and digits one each, marks themselves.
CLASS = np.arange(256, dtype=np.uint8)
CLASS[0x61:0x7B] = CLASS[0x80:] = ord("a")
CLASS[0x41:0x5B] = ord("A")
CLASS[0x30:0x3A] = ord("9")


def index_vectors() -> np.ndarray:
    """The index vector of every bucket: NONZERO random places hold +1 or -1."""
    draws = np.random.default_rng(6)
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for _ in range(NONZERO):
        vectors[np.arange(BUCKETS), draws.integers(0, SIZE, BUCKETS)] = draws.choice([-1.0, 1.0], BUCKETS)
    return vectors


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, forms, bounds)``: the buckets of each word's two tokens; text i has those from bounds[i] to bounds[i + 1]."""
    data, begins = joined(texts)
    words, starts = hash_runs(LOWER[data])
    kinds = CLASS[data]
    shown = np.r_[True, kinds[1:] != kinds[:-1]] | WHITE[data]
    forms, _ = hash_runs(kinds[shown])
    forms[1:][words[1:] == words[:-1]] ^= np.uint64(BASE)
    half = np.uint64(BUCKETS // 2 - 1)
    return (words & half).astype(np.int64), (mix(forms) & half).astype(np.int64) + BUCKETS // 2, np.searchsorted(starts, begins)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of every bucket, from all texts of ``docs``.

    Tasks count which forms stand beside each bucket's tokens, already projected to SIZE
    numbers; Spark adds these counts.  What reaches the driver has BUCKETS x SIZE numbers at any input size.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors().astype(np.float64)
        total = np.zeros((BUCKETS, SIZE))
        for batch in batches:
            for texts in portions(batch.column(0)):
                words, forms, bounds = tokens(texts)
                if len(words) < 2:
                    continue
                near = np.ones(len(words) - 1, bool)  # neighbours within one text
                near[np.clip(bounds[1:-1] - 1, 0, len(near) - 1)] = False
                left, right = np.flatnonzero(near), np.flatnonzero(near) + 1
                pair = np.concatenate([t[a] * BUCKETS + forms[b] for t in (words, forms) for a, b in ((left, right), (right, left))])
                seen, counts = np.unique(pair, return_counts=True)
                of, beside = seen // BUCKETS, seen % BUCKETS
                first = np.flatnonzero(np.diff(of, prepend=-1))
                if len(first):
                    total[of[first]] += np.add.reduceat(index[beside] * counts[:, None], first)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], ["bucket", "near"])

    parts = docs.select(text).mapInArrow(gather, "bucket long, near array<double>")
    sums = parts.groupBy("bucket").agg(F.array(*(F.sum(F.col("near")[i]) for i in range(SIZE))).alias("near")).toPandas()
    vectors = index_vectors()
    if len(sums):
        near = np.stack(sums["near"].to_numpy())
        length = np.linalg.norm(near, axis=1, keepdims=True)
        vectors[sums["bucket"].to_numpy()] += (near / np.maximum(length, 1e-9)).astype(np.float32)
    return vectors


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words beside the mean vector of its forms; zeros without words."""
    words, forms, bounds = tokens(texts)
    out = np.zeros((len(texts), 2 * SIZE), np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for at, part in ((0, words), (SIZE, forms)):
            out[full, at : at + SIZE] = np.add.reduceat(vectors[part], bounds[full]) / np.diff(bounds)[full, None]
    return out


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides what the second one gives."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 800, decay: float = 1e-3) -> Network:
    """Fit on four fifths of the rows, choose the temperature on the rest.  With one label only, every score is that label's share."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    draws = np.random.default_rng(3)
    net = Network(
        x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1]),
        [draws.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)],
    )
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        net.layers[3][:] = np.log(share / (1 - share))
        return net
    order = draws.permutation(len(x))
    rest, fit = order[: len(x) // 5], order[len(x) // 5 :]
    inputs = (x - net.mean) / net.scale
    first = [np.zeros_like(p) for p in net.layers]
    second = [np.zeros_like(p) for p in net.layers]
    for step in range(1, steps + 1):
        rows = fit[draws.integers(0, len(fit), min(len(fit), 1024))]
        w1, b1, w2, b2 = net.layers
        hidden = np.tanh(inputs[rows] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y[rows]) / len(rows)
        back = error[:, None] * w2 * (1 - hidden**2)
        slopes = [inputs[rows].T @ back + decay * w1, back.sum(axis=0), hidden.T @ error + decay * w2, error.sum(keepdims=True)]
        for value, slope, m, v in zip(net.layers, slopes, first, second, strict=True):  # Adam
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        z = net.logits(x[rest])
        loss = {t: np.logaddexp(0, np.where(y[rest] > 0, -z, z) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def fitted(docs: DataFrame, labelled: DataFrame, max_labelled: int, doc_id: str, text: str) -> Callable[[pa.Array], np.ndarray]:
    """Learn from ``docs`` and ``labelled``; returns a function from a column of texts to their scores, to be used in tasks."""
    vectors = word_vectors(docs, text)
    sample = (
        labelled.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).withColumnRenamed("doc_id", "_id")
    )
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column(1)):
                values = pooled(texts, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(list(values), pa.list_(pa.float32()))], ["label", "pooled"]
                )
                at += len(texts)

    known = docs.join(F.broadcast(sample), F.col(doc_id) == F.col("_id")).select(F.col("_label").cast("int"), text)
    # Ids may repeat in ``docs``; the bound holds all the same.
    seen: pd.DataFrame = known.mapInArrow(pool, "label int, pooled array<float>").limit(max_labelled).toPandas()
    inputs = np.stack(seen["pooled"].to_numpy()) if len(seen) else np.zeros((0, 2 * SIZE))
    network = fit_network(inputs, seen["label"].to_numpy())

    def scores(column: pa.Array) -> np.ndarray:
        found = [network.score(pooled(texts, shared.value)) for texts in portions(column)]
        return np.concatenate(found) if found else np.zeros(0)

    return scores


def score_quality(
    docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """All columns of ``docs`` but the text, and ``score``: how likely its text has label 1, from 0 to 1.

    ``labelled (doc_id, label)`` holds 0 and 1; other labels and null ids are left out.  At most
    ``max_labelled`` of them, chosen by a hash of the id, fit the network.  Word
    vectors come from all texts.  Null texts count as empty; an empty text has a score too.
    """
    scores = fitted(docs, labelled, max_labelled, doc_id, text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores(batch.column(-1)), pa.float64())], names)

    kept = [c for c in docs.columns if c not in (text, "score")]
    names = [*kept, "score"]
    schema = docs.select(*kept).schema.add("score", "double")
    return docs.select(*kept, text).mapInArrow(score, schema)


def keep_good(docs: DataFrame, labelled: DataFrame, least: float = 0.5, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs (doc_id, text, ...)`` whose text scores ``least`` or more, as they are; see ``score_quality``."""
    scores = fitted(docs, labelled, max_labelled, "doc_id", "text")
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(at)) >= least))

    return docs.mapInArrow(keep, docs.schema)
