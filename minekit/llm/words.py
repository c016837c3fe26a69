"""Words of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# An odd base: its powers, and so the hash of any word, are invertible modulo 2^64.
BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i below ``length``."""
    up, down = np.full(length, BASE, np.uint64), np.full(length, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def portions(column: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a column, a null as an empty one, in lists of about ``chars`` characters."""
    held: list[str] = []
    size = 0
    for text in column:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a space after each, and where each text begins."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b" ".join(coded) + b" ", np.uint8), np.cumsum([0, *(len(c) + 1 for c in coded)])


def hash_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words in ``data``, which ends with white space, and where they start."""
    inside = np.r_[False, ~WHITE[data]]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text i has the words ``hashes[bounds[i]:bounds[i + 1]]``, in order.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    data, begins = joined(texts)
    hashes, starts = hash_runs(LOWER[data])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text of fewer words is one run; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = words.copy()
    for shift in range(1, width):
        runs[:-shift or None] = mix(runs[:-shift or None] * np.uint64(BASE)) + words[shift:]
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for word in words[a:b]:
                short = mix(short * np.uint64(BASE) + word)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
