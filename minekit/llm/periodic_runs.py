"""Passages that repeat a short pattern of words, found by recompression.

The words of many texts are written as one row of symbols, with a symbol of its own between texts.  Two steps in turn
make the row shorter: blocks of one repeated symbol become one symbol, and so do pairs whose first symbol is
drawn as left and whose second is drawn as right.  The levels are a run-length grammar: equal symbols stand for equal words,
and long equal stretches are compressed alike but for their ends.  How far the words from two places on are equal is so read
off by climbing while symbols agree and descending to where they first differ.

A run with period p holds a stretch of words equal to those p further on.  For each p a grid of places is so
dense that one of them lies in each such stretch; together the grids have about n log n places.  Each is extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.llm.words import BASE, mix

LEAST_LENGTH = 24
LEAST_EXPONENT = 3
BYTES_AT_ONCE = 4_000_000
PLACES_AT_ONCE = 1_000_000
LONG_RUN = 10_000  # words from which on it pays to remember a run
RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Level:
    """The symbols of one level, the place above that each became a part of, and where the parts of each place above begin."""

    symbols: np.ndarray
    parent: np.ndarray
    begins: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        above, here = len(self.begins) - 2, len(self.symbols)
        return Level(self.symbols[::-1], above - self.parent[::-1], here - self.begins[::-1], self.blocks)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``symbols``, which are not negative, down to one symbol."""
    levels: list[Level] = []
    unused = int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        blocks = len(levels) % 2 == 0
        if blocks:
            first = np.r_[True, symbols[1:] != symbols[:-1]]
        else:
            salt = np.uint64(len(levels) * BASE % (1 << 64))
            right = (mix(symbols.astype(np.uint64) + salt) >> np.uint64(63)).astype(bool)
            first = np.r_[True, right[:-1] | ~right[1:]]
        begins = np.r_[np.flatnonzero(first), len(symbols)]
        sizes = np.diff(begins)
        above = symbols[begins[:-1]]
        merged = np.flatnonzero(sizes > 1)
        rest = sizes[merged] if blocks else symbols[begins[merged] + 1]
        distinct, names = np.unique(above[merged] << 32 | rest, return_inverse=True)
        above[merged] = unused + names
        unused += len(distinct)
        levels.append(Level(symbols, np.cumsum(first) - 1, begins, blocks))
        symbols = above
    return levels


def common_lengths(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols from each place in ``left`` on equal those from the place in ``right`` on.

    The places of a pair differ, and a symbol that occurs once ends the row.
    """
    x, y, depth = left.copy(), right.copy(), np.zeros(len(left), np.int64)
    live = np.arange(len(left))
    for number, level in enumerate(levels):
        live = live[level.symbols[x[live]] == level.symbols[y[live]]]
        if not len(live):
            break
        a, b = x[live], y[live]
        above, beside = level.parent[a], level.parent[b]
        inside = (level.begins[above] != a) | (level.begins[beside] != b)
        step = np.minimum(level.begins[above + 1] - a, level.begins[beside + 1] - b) if level.blocks else 1
        a, b = a + inside * step, b + inside * step
        x[live], y[live] = a, b
        above, beside = level.parent[a], level.parent[b]
        begin = (level.begins[above] == a) & (level.begins[beside] == b)  # elsewhere the symbols now differ
        live = live[begin]
        x[live], y[live] = above[begin], beside[begin]
        depth[live] = number + 1
    for number in range(depth.max(initial=0), 0, -1):
        level = levels[number - 1]
        live = np.flatnonzero(depth >= number)
        above, beside = x[live], y[live]
        a, b = level.begins[above], level.begins[beside]
        step = np.minimum(level.begins[above + 1] - a, level.begins[beside + 1] - b) if level.blocks else 1
        equal = level.symbols[a] == level.symbols[b]
        x[live], y[live] = a + equal * step, b + equal * step
    return x - left


def grid(sizes: np.ndarray, least_length: int, least_exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, place, period)``, in parts: for each period of each text places that no long enough run avoids."""
    periods = np.where(sizes >= least_length, sizes // least_exponent, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    apart = np.maximum(least_length - period, (least_exponent - 1) * period)
    counts = -(-(sizes[text] - period) // apart)
    ends = np.cumsum(counts)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PLACES_AT_ONCE, ends[-1] if len(ends) else 0, PLACES_AT_ONCE)), len(ends)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        each = np.repeat(np.arange(a, b), counts[a:b])
        number = np.arange(len(each)) - np.repeat(ends[a:b] - counts[a:b] - (ends[a - 1] if a else 0), counts[a:b])
        yield text[each], number * apart[each], period[each]


def find_runs(words: np.ndarray, sizes: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """The runs of all texts as rows ``text, start, length, period``, in this order.

    ``words`` are the words of all texts in a row, equal words having equal numbers from 0 on; text i has ``sizes[i]`` of them.
    """
    begins = np.cumsum(sizes + 1) - sizes
    symbols = np.arange(len(words) + len(sizes) + 1) + words.max(initial=0) + 1  # between texts, each once
    symbols[np.arange(len(words)) + np.repeat(np.arange(len(sizes)) + 1, sizes)] = words
    levels: list[Level] = []
    mirrored: list[Level] = []
    found = [np.zeros((0, 4), np.int64)]
    # For each symbol the end and the period of a run found in earlier parts: multiples of its period tell nothing new inside it.
    run_end, run_period = np.zeros((2, len(symbols)), np.int64)
    for text, place, period in grid(sizes, least_length, least_exponent):
        here = begins[text] + place
        known = (run_end[here] > here + period) & (period % np.maximum(run_period[here], 1) == 0)
        equal = (symbols[here] == symbols[here + period]) & ~known
        text, period, here = text[equal], period[equal], here[equal]
        if not len(text):
            continue
        if not levels:
            levels = compress(symbols)
            mirrored = [level.mirrored() for level in levels]
        after = common_lengths(levels, here, here + period)
        before = common_lengths(mirrored, len(symbols) - here - period, len(symbols) - here)
        length = before + after + period
        enough = length >= np.maximum(least_length, least_exponent * period)
        rows = np.stack([text, here - before - begins[text], length, period], axis=1)[enough]
        found.append(np.unique(rows, axis=0))
        for of, start, size, smallest in found[-1][found[-1][:, 2] > LONG_RUN].tolist():
            first = begins[of] + start
            if run_end[first] < first + size:
                run_end[first : first + size], run_period[first : first + size] = first + size, smallest
    rows = np.unique(np.concatenate(found), axis=0)
    # A run is also found with multiples of its period; the smallest comes first.
    return rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]] if len(rows) else rows


def slices(batch: pa.RecordBatch, column: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts in ``column`` have about ``size`` bytes."""
    total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        last = int(np.searchsorted(total, (total[at - 1] if at else 0) + size)) + 1
        yield batch.slice(at, last - at)
        at = last


def periodic_runs(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, runs, collapsed``, one row for each row of ``docs``.

    Words are what ASCII white space separates in the whole text, numbered from 0.  A run is a stretch of at least
    ``least_length`` words and ``least_exponent`` (2 or more) times its smallest period, which no neighbouring word continues.
    ``runs`` holds ``start, length, period`` of each, by start, then length.  ``collapsed`` joins by one space the words that no
    run holds after its first period.  A null text counts as empty: it has no runs and collapses to an empty text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                split = pc.ascii_split_whitespace(batch.column(1).fill_null(""))
                pieces = split.flatten()
                of = np.repeat(np.arange(len(batch)), split.value_lengths().to_numpy())
                full = pc.greater(pc.binary_length(pieces), 0)
                words, of = pieces.filter(full), of[full.to_numpy(zero_copy_only=False)]
                sizes = np.bincount(of, minlength=len(batch))
                runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes, least_length, least_exponent)
                begins = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
                change = np.bincount(begins + runs[:, 3], minlength=len(words) + 1) - np.bincount(begins + runs[:, 2], minlength=len(words) + 1)
                kept = np.cumsum(change[: len(words)]) == 0
                fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
                columns = [batch.column(0), grouped(runs[:, 0], fields, len(batch))]
                columns.append(pc.binary_join(grouped(of[kept], words.filter(pa.array(kept)), len(batch)), " "))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")


def grouped(of: np.ndarray, values: pa.Array, groups: int) -> pa.ListArray:
    """``values`` as one list for each of ``groups``; ``of`` ascends."""
    ends = np.cumsum(np.bincount(of, minlength=groups))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values)
