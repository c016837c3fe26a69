"""Token ids of whole texts in compact binary files, and back.

Ids are numbered anew by how often the whole corpus uses them, the most frequent one first.  A
number takes one to four bytes; how many is said by two bits in a control byte for each four numbers.
A document's control bytes and data bytes lie apart, so that a table with one row for each control byte decodes it at once.

A folder of token files has two parts.  ``vocabulary`` is a Parquet table ``rank, id, n``.  ``ids`` holds
the files; read in order of name they hold the documents in ascending order of id.  A file is a row of blocks,
each followed by a line feed.  All numbers in a block are little-endian:

- four of 64 bits: its place (the number of its file << 32 | its number in there), documents, ids, bytes of all documents
- for each document four of 64 bits: its id, 1 or 0 if its id is null, how many ids it has, how many bytes
- for each document its control bytes (the first number has the lowest bits) and its data bytes
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType
from tokenizers import Tokenizer

from minekit.llm.words import portions
from minekit.workspace import checkpoint_root

IDS_PER_BLOCK = 1 << 20  # a block ends with the document that reaches this size
IDS_PER_FILE = 1 << 24
# Documents of the sample that says where each file begins.
ROWS_PER_BOUND = 100
CHUNKS_KEPT = 800_000  # pieces between white space whose ids a worker keeps; beyond that the store is emptied and filled anew
CHARS_AT_ONCE = 4_000_000

WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")  # white space for Arrow, but not for tokenizers
LETTER_MARK = r"(\pL)([!-&(-/:-@\[-`{-~])"  # a mark other than an apostrophe after a letter
BETWEEN = "\x01"  # has one id and stands between chunks that are encoded together
CHUNKS_TOGETHER = 500
JOINED_AT_ONCE = 20  # what the tokenizer returns takes far more room than the ids taken from it
# Row c: how many bytes the four numbers under control byte c have, and which of 4 x 4 bytes these are.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
PLACES = (np.arange(4) < SIZES[:, :, None]).reshape(256, 16)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of ``numbers``, which are below 2^32."""
    numbers = np.concatenate([numbers, np.zeros(-len(numbers) % 4, numbers.dtype)]).astype("<u4")
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), numbers.view(np.uint8)[PLACES[control].ravel()].tobytes()


def unpack_numbers(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_numbers`` gave these bytes for."""
    numbers = np.zeros(4 * len(control), "<u4")
    numbers.view(np.uint8)[PLACES[control].ravel()] = data
    return numbers[:n]


class ChunkEncoder:
    """Encodes many texts at once, each distinct chunk between white space once.

    The tokenizer ignores the case of A-Z, drops white space and parts letters from marks, so that a space may part them too.
    """

    def __init__(self, spec: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        (self.between,) = self.library.encode(BETWEEN, add_special_tokens=False).ids
        self.empty()

    def empty(self) -> None:
        self.numbers: dict[str, int] = {}  # chunk i has ids[ends[i - 1]:ends[i]]
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def chunks(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """What stands between white space in all texts, special tokens apart, and how many such chunks each text has."""
        special = [i for i, t in enumerate(texts) if "<" in t and self.special.search(t)]
        parted = pc.replace_substring_regex(pc.ascii_lower(pa.array(texts, pa.string())), LETTER_MARK, r"\1 \2")
        if special or any(map(SEPARATORS.search, texts)):
            lowered = parted.to_pylist()
            for i in special:
                lowered[i] = self.special.sub(r" \g<0> ", texts[i])
            split = pa.array([WHITE_SPACE.split(t) for t in lowered], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(parted)
        return split.flatten(), split.value_lengths().to_numpy()

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def look_up(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk in the store."""
        if len(self.numbers) > CHUNKS_KEPT:
            self.empty()
        new = [c for c in chunks if c not in self.numbers]
        odd = [c for c in new if BETWEEN in c]
        if odd:
            new = [c for c in new if BETWEEN not in c]
        joined = [f" {BETWEEN} ".join([*new[i : i + CHUNKS_TOGETHER], ""]) for i in range(0, len(new), CHUNKS_TOGETHER)]
        found = [ids for i in range(0, len(joined), JOINED_AT_ONCE) for ids in self.encoded(joined[i : i + JOINED_AT_ONCE])]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        last = np.flatnonzero(ids == self.between)
        sizes = [np.diff(last, prepend=-1) - 1]
        alone = self.encoded(odd)
        sizes.append(np.array([len(a) for a in alone], np.int64))
        self.numbers.update(zip(new + odd, range(len(self.numbers), len(self.numbers) + len(new) + len(odd)), strict=True))
        self.ends = np.concatenate([self.ends, (np.cumsum(np.concatenate(sizes)) + len(self.ids)).astype(np.int32)])
        self.ids = np.concatenate([self.ids, np.delete(ids, last), *alone])
        return np.fromiter(map(self.numbers.__getitem__, chunks), np.int32, len(chunks))

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each text, and where each text ends."""
        chunks, per_text = self.chunks(texts)
        coded = chunks.dictionary_encode()
        number = self.look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        del chunks, coded
        begins = np.r_[np.int32(0), self.ends][number]
        lengths = self.ends[number] - begins
        ends = np.cumsum(lengths, dtype=np.int64)
        # Places and ids are by far the longest arrays here: 32 bits do for the places in the store, and one array holds them.
        places = np.repeat((begins - (ends - lengths)).astype(np.int32), lengths)
        places += np.arange(len(places), dtype=np.int32)
        ids = self.ids[places]
        text_ends = np.r_[0, ends][np.cumsum(per_text)]
        if end_id is None:
            return ids, text_ends
        return np.insert(ids, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=2)
def chunk_encoder(spec: str) -> ChunkEncoder:
    return ChunkEncoder(spec)


def with_token_ids(docs: DataFrame, spec: str, end_id: int | None = None, text: str = "text", raw: bool = False) -> DataFrame:
    """All columns of ``docs`` but the text, and ``ids``: the token ids of each whole text, then ``end_id``.

    ``ids`` is an array of integers, or, if ``raw``, unsigned 32-bit integers, little-endian, in a row.  A column ``ids`` of the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kept = [c for c in docs.columns if c not in (text, "ids")]
    names = [*kept, "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(shared.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(len(kept)), CHARS_AT_ONCE):
                ids, ends = encoder.encode(texts, end_id)
                offsets = np.r_[0, ends]
                if raw:
                    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                    column = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
                else:
                    column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(texts)) for c in batch.columns[: len(kept)]), column], names)
                at += len(texts)
            pa.default_memory_pool().release_unused()

    schema = docs.select(*kept).schema.add("ids", BinaryType() if raw else ArrayType(IntegerType()))
    return docs.select(*kept, text).mapInArrow(encode, schema)


def numbers_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of ``ids`` in a row, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
    data = column.buffers()[2]
    numbers = np.frombuffer(data, "<u4", (offsets[-1] - offsets[0]) // 4, offsets[0]) if data and offsets[-1] > offsets[0] else np.zeros(0, "<u4")
    return numbers, np.diff(offsets) // 4


def vocabulary(tokens: DataFrame) -> np.ndarray:
    """The ids in use and their counts, the most frequent first, as an array of two columns; no longer than the tokenizer's vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(numbers_in(batch.column(0))[0])
            if len(here) > len(total):
                here, total = total, here
            total[: len(here)] += here
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return rows.sort_values(["n", "id"], ascending=[False, True])[["id", "n"]].to_numpy(np.int64)


def _order_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """``_row``, ``doc_id`` and whether it is known: what documents are ordered by, the last one first."""
    doc = rows.column("doc_id")
    return np.array([rows.column("_row").to_numpy(), doc.fill_null(0).to_numpy(), doc.is_valid().to_numpy(False)], np.int64)


def file_bounds(tokens: DataFrame, files: int) -> np.ndarray:
    """The order keys of the first document of each file but the first, from a sample of about ``ROWS_PER_BOUND`` documents a file.

    Spark's own range partitioning would pack all ids once more to take its sample.
    """
    share = min(1.0, files * ROWS_PER_BOUND / max(1, tokens.count()))
    keys = _order_keys(tokens.select("doc_id", "_row").sample(share, seed=1).toArrow())
    keys = keys[:, np.lexsort(keys)]
    return keys[:, np.arange(1, files) * keys.shape[1] // files] if keys.shape[1] else keys


def file_of(rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """The number of the file for each row: how many bounds are not after it."""
    order = np.lexsort(np.concatenate([bounds, _order_keys(rows)], axis=1))
    file = np.empty(len(order), np.int32)
    file[order] = np.cumsum(order < bounds.shape[1])
    return file[bounds.shape[1] :]


def write_token_files(
    docs: DataFrame, spec: str, path: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text", ids_per_file: int = IDS_PER_FILE
) -> None:
    """Encode every whole text of ``docs`` and write the ids below the new folder ``path``, in ascending order of ``doc_id``.

    ``spec`` is the text of a tokenizer file whose tokenizer drops white space; special tokens are recognised in texts,
    none are added.  ``end_id`` follows each document.  Null and empty texts have no other ids.  ``doc_id`` is an integer;
    null ids come first, rows of one id keep their order.  Other columns are left out.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/minekit/steps/{uuid.uuid4().hex}"
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with_token_ids(named, spec, end_id, raw=True).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    used = vocabulary(tokens)
    table = spark.createDataFrame([(rank, int(i), int(n)) for rank, (i, n) in enumerate(used)], "rank int, id int, n long")
    table.coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(used[:, 0].max(initial=0) + 1, np.uint32)
    ranks[used[:, 0]] = np.arange(len(used))
    shared = spark.sparkContext.broadcast(ranks)
    files = max(1, -(-int(used[:, 1].sum()) // ids_per_file))
    bounds = file_bounds(tokens, files)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_encoder.cache_clear()  # all texts are encoded; a worker that lives on would hold its store
        for batch in batches:
            numbers, sizes = numbers_in(batch.column(2))
            ends = np.cumsum(sizes).tolist()
            packed = [b"".join(pack_numbers(part)) for part in np.split(shared.value[numbers], ends[:-1])] if ends else []
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary()), pa.array(file_of(batch, bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_row", "n", "packed", "_file"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        heads: list[list[int]] = []
        packed: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            head = np.array([[place, len(heads), size, sum(map(len, packed))], *heads], "<i8").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([b"".join([head, *packed])], pa.binary())], ["block"])

        for batch in batches:
            for doc, n, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heads.append([doc or 0, doc is not None, n, len(data)])
                packed.append(data)
                size += n
                if size >= IDS_PER_BLOCK:
                    yield block()
                    heads, packed, size, place = [], [], 0, place + 1
        if heads:
            yield block()

    rows = tokens.select("doc_id", "_row", "ids").mapInArrow(pack, "doc_id long, _row long, n long, packed binary, _file int")
    ordered = rows.repartitionById(files, F.col("_file")).sortWithinPartitions("doc_id", "_row").select("doc_id", "n", "packed")
    # The text writer puts out the bytes as they are and a line feed after each block.
    lines = ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
    lines.write.option("maxRecordsPerFile", max(1, 2 * ids_per_file // IDS_PER_BLOCK)).text(f"{path}/ids")


def file_blocks(content: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The head of each block in a file, and where what follows it begins."""
    at = 0
    while at < len(content):
        head = np.frombuffer(content[at : at + 32].tobytes(), "<i8")
        yield head, at + 32
        at += 32 + 32 * int(head[1]) + int(head[3]) + 1


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: the documents that ``write_token_files`` wrote to ``path``.

    ``start`` counts the ids of all documents before this one.  With ``digests`` the CRC-32 of the ids, each as four
    bytes, little-endian, stands in for them: ``ids_crc32``.
    """
    used = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)  # bounded by the tokenizer
    shared = spark.sparkContext.broadcast(used)
    files = spark.read.format("binaryFile").load(f"{path}/ids").select("path", "content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                heads = [head for head, _ in file_blocks(np.frombuffer(content.as_buffer(), np.uint8))]
                if heads:
                    row = [[name.as_py()], [int(heads[0][0])], [int(sum(h[2] for h in heads))]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, row)), ["path", "place", "n"])

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.mapInArrow(sizes, "path string, place long, n long")  # one short row for each file
    starts = totals.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch.column(0), batch.column(1), strict=True):
                whole, start = np.frombuffer(content.as_buffer(), np.uint8), start.as_py()
                for head, at in file_blocks(whole):
                    at += 32 * int(head[1])
                    ids, known, counts, sizes = np.frombuffer(whole[at - 32 * int(head[1]) : at].tobytes(), "<i8").reshape(-1, 4).T
                    found = []
                    for n, size in zip(counts.tolist(), sizes.tolist(), strict=True):
                        data = at + -(-n // 4)
                        found.append(shared.value[unpack_numbers(whole[at:data], whole[data : at + size], n)])
                        at += size
                    offsets = np.r_[0, np.cumsum(counts)]
                    if digests:
                        last = pa.array([zlib.crc32(f.astype("<u4")) for f in found], pa.int64())
                    else:
                        last = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(ids, mask=known == 0), pa.array(start + offsets[:-1]), pa.array(counts), last], names)
                    start += int(head[2])

    names = ["doc_id", "start", "n_tokens", "ids_crc32" if digests else "ids"]
    outputs = "ids_crc32 long" if digests else "ids array<int>"
    # Sixteen bytes for each file, which itself holds millions of ids.
    placed = files.join(F.broadcast(starts), "path").select("content", "start")
    return placed.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {outputs}")
