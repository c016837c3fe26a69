"""Byte-pair encoding and decoding of whole texts by an index of pair occurrences.

All new words of a batch are encoded together.  An index maps each pair of
neighbouring symbols to all its positions in those words.  The ranks present are applied
in ascending order: each merge rewrites the positions of its pair and enters the
pairs that it creates into the index.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minekit.llm.words import portions

# Chunks of text between white space that a worker keeps encoded; beyond that the store is emptied and filled anew.
CHUNKS_KEPT = 300_000
CHARS_AT_ONCE = 8_000_000


# Letters, digits and marks whose case, composition and class all Unicode versions in use agree on.
COMMON = regex.compile(r"[\x00-\u024F\u0391-\u03A1\u03A3-\u03CE\u0400-\u045F\u2010-\u2027\u20AC\u3041-\u3094\u30A1-\u30FA\u4E00-\u9FA5]*")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")  # white space for str.split, but not for tokenizers
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if visible, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class WordBpe:
    """A tokenizer whose words end in a suffix symbol, as described by a tokenizers JSON file.

    It takes files with this set-up: compose (NFC), white space to spaces, lower case; keep
    the matches of one split pattern; byte-level BPE; special tokens matched as they are.
    """

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        model = parts["model"]
        kinds = [x["type"] for x in parts["normalizer"]["normalizers"]]
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or model["type"] != "BPE" or parts["decoder"] or not split["invert"]:
            raise ValueError("this tokenizer file needs steps that WordBpe does not have")
        vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.token = [t for t, _ in sorted((vocab | self.special).items(), key=lambda x: x[1])]  # ids have no gaps
        chars, suffix = byte_characters(), model["end_of_word_suffix"]
        self.inner = [vocab[c] for c in chars]
        self.last = [vocab[c + suffix] for c in chars]
        self.inner, self.last = np.array(self.inner), np.array(self.last)
        self.byte = {c: i for i, c in enumerate(chars)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        keys = np.array([a << 32 | b for a, b, _ in self.merges])
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.library = Tokenizer.from_str(spec)
        self.special_ids = {content: i.to_bytes(4, "little") for content, i in self.special.items()}
        self.ids = dict(self.special_ids)

    def split(self, chunks: list[str]) -> tuple[list[bytes], list[int]]:
        """The words of chunks without white space, in UTF-8, and how many bytes the words of each chunk have."""
        text = " ".join(chunks)
        if COMMON.fullmatch(text):
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # sigma has one lower case here
            text = text.lower()
            return [w.encode() for w in self.words.findall(text)], [len(c.encode()) for c in text.split(" ")]
        words, sizes = [], []
        for chunk in chunks:
            normal = self.library.normalizer.normalize_str(chunk)
            found = [bytes(map(self.byte.__getitem__, w)) for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
            words += found
            sizes.append(sum(map(len, found)))
        return words, sizes

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The token ids of chunks without white space, as little-endian unsigned 32-bit integers."""
        words, sizes = self.split(chunks)
        if not words:
            return [b""] * len(chunks)
        ends = np.cumsum([len(w) for w in words])
        starts, n = np.r_[0, ends[:-1]], int(ends[-1])
        data = np.frombuffer(b"".join(words), np.uint8)
        # Position n stands for "none".
        symbols = np.append(self.inner[data], -1)
        symbols[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = before[starts] = n
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(left: np.ndarray) -> None:
            """Put the pairs that begin at ``left`` into the index."""
            pair = symbols[left] << 32 | symbols[after[left]]
            found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = self.keys[found] == pair
            left, ranks = left[known], self.rank[found[known]]
            order = np.argsort(ranks, kind="stable")
            left, ranks = left[order], ranks[order]
            if not len(ranks):
                return
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, a, b in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)], strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(left[a:b])

        enter(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            first, second, merged = self.merges[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[symbols[at] == first]
            at = at[symbols[after[at]] == second]  # others were taken by earlier merges
            if first == second:  # in a run of one symbol, every second pair from the left
                taken, free = -1, []
                for here, following in zip(at.tolist(), after[at].tolist(), strict=True):
                    if here != taken:
                        free.append(here)
                        taken = following
                at = np.array(free, np.int64)
            gone = after[at]
            symbols[at], symbols[gone] = merged, -1
            after[at] = following = after[gone]
            before[following] = at
            previous = before[at]
            enter(np.concatenate([at[following < n], previous[previous < n]]))
        live = symbols[:n] >= 0
        ids = symbols[:n][live].astype("<u4").tobytes()
        bounds = (4 * np.r_[0, np.cumsum(live)][np.r_[0, np.cumsum(sizes)]]).tolist()
        return [ids[a:b] for a, b in itertools.pairwise(bounds)]

    def chunks(self, text: str) -> list[str]:
        """What stands between white space, each special token being a chunk of its own."""
        if "<" in text and self.special_pattern.search(text):
            text = self.special_pattern.sub(r" \g<0> ", text)
        return text.split() if not SEPARATORS.search(text) else [c for c in WHITE_SPACE.split(text) if c]

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and the decoded text."""
        split = [self.chunks(t) for t in texts]
        if len(self.ids) > CHUNKS_KEPT:
            self.ids = dict(self.special_ids)
        new = {c for found in split for c in found} - self.ids.keys()
        plain = list(new) if COMMON.fullmatch("".join(new)) else [c for c in new if COMMON.fullmatch(c)]
        for part in (plain, list(new.difference(plain))):
            self.ids.update(zip(part, self.encode_chunks(part), strict=True))
        for found in split:
            ids = b"".join(map(self.ids.__getitem__, found))
            yield ids, " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(spec: str) -> WordBpe:
    return WordBpe(spec)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file: ``path`` itself, or word_bpe_49k.json in the folder ``path``."""
    with open(os.path.join(path, "word_bpe_49k.json") if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, spec: str, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: the token ids of each whole text and what they decode to.

    ``spec`` is the text of a tokenizer file (``read_tokenizer``); special tokens are
    recognised in texts, none are added.  A null or empty text has no tokens.  With
    ``digests``, SHA-256 digests in hexadecimal stand in for ids (each as four bytes, little-endian) and decoded
    text (UTF-8): ``ids_sha256, decoded_sha256``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(1), CHARS_AT_ONCE):
                rows = list(bpe.encode_batch(texts))
                counts = pa.array([len(ids) // 4 for ids, _ in rows], pa.int64())
                if digests:
                    ids = pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in rows])
                    decoded = pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in rows])
                else:
                    offsets = pc.cumulative_sum(pa.concat_arrays([pa.array([0], pa.int64()), counts])).cast(pa.int32())
                    values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(i for i, _ in rows))])
                    ids, decoded = pa.ListArray.from_arrays(offsets, values), pa.array([t for _, t in rows], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), counts, ids, decoded], names)
                at += len(rows)

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kind = docs.schema[doc_id].dataType.simpleString()
    outputs = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(encode, f"doc_id {kind}, n_tokens long, {outputs}")
