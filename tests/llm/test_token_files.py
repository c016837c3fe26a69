"""Token files: an exact round trip against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from minekit.llm import bpe, token_files


def test_numbers_of_all_lengths_return():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 1001):
        numbers = (rng.integers(0, 2**32, n, dtype=np.uint64) >> rng.integers(0, 32, n, dtype=np.uint64)).astype(np.uint32)
        control, data = token_files.pack_numbers(numbers)
        assert len(control) == -(-n // 4)
        back = token_files.unpack_numbers(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)
        assert back.tolist() == numbers.tolist()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_files_hold_what_the_library_encodes(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_BLOCK", 50)
    spec = bpe.read_tokenizer(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_str(spec)
    texts = [None, "", " \n", "Hello, WORLD don't", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ Σ", "İstanbul x²³ ½ 12345"]
    texts += ["été \x1c a\x1cb \x85 z", "日本語 😀😀", "aaaa aaaa!!!!", "long " * 30_000, "same", "same", "x\x01y \x01 z\x01", "It's a,,b.c'S (d)e!", "I\u0307 A\u0300,=\u0338"]
    rows = [(n * 7 % 17 if n else None, t, "x") for n, t in enumerate(texts)] + [(3, "an id twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_files.write_token_files(docs, spec, f"{scratch}/tokens", end_id=2, ids_per_file=1000)
    found = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc_id, start, len(want), want)
        start += len(want)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_an_empty_table_makes_files_without_documents(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, bpe.read_tokenizer(os.environ["TOKENIZER_DIR"]), f"{scratch}/tokens")
    assert token_files.read_token_files(spark, f"{scratch}/tokens", digests=True).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_many_new_words_reach_the_tokenizer_in_parts(monkeypatch):
    encoder = token_files.ChunkEncoder(bpe.read_tokenizer(os.environ["TOKENIZER_DIR"]))
    library, sizes = encoder.library, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "library", Counted())
    text = " ".join(f"w{n}" for n in range(30_000))
    ids, _ = encoder.encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 60 and max(sizes) <= 20


def test_documents_are_dealt_to_files_by_order_and_evenly(spark, monkeypatch):
    """Files follow from document ids alone, so that token ids are packed only once."""
    monkeypatch.setattr(token_files, "ROWS_PER_BOUND", 1000)  # the sample holds all documents
    ids = [None] * 50 + [7] * 400 + list(range(-275, 275))
    tokens = spark.createDataFrame([(doc, row) for row, doc in enumerate(ids)], "doc_id long, _row long")
    bounds = token_files.file_bounds(tokens, 5)
    (batch,) = tokens.toArrow().combine_chunks().to_batches()
    files = token_files.file_of(batch, bounds).tolist()
    in_order = [file for _, file in sorted(zip(((d is not None, d or 0, r) for r, d in enumerate(ids)), files, strict=True))]
    assert in_order == sorted(in_order)
    assert [in_order.count(f) for f in range(5)] == [200] * 5
