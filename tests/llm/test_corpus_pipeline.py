"""The corpus pipeline from start to end, on made-up documents."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from minekit.llm import bpe


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_documents_become_sequences(spark, scratch, monkeypatch):
    # Made-up prose is good, made-up shouting is not; the key is made up too.
    rng = random.Random(4)
    words = [a + b for a in ("ri", "sto", "fie", "wa", "lo") for b in ("ver", "ne", "ld", "ter", "ng", "mer")]
    prose = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(120)]
    rows = [(n, t, "en", f"s{n % 7}") for n, t in enumerate(prose)]
    rows += [(200 + n, " ".join(rng.choice(words).upper() + "!!" for _ in range(60)), "en", "s1") for n in range(120)]
    rows += [(400, "  " + prose[3], "en", "s2"), (401, prose[4] + " end", "en", "s2"), (402, prose[5][:-1] + ' token = "9f8a7b6c5d4e3f2a1b0c9d8e".', "en", "s3")]
    rows += [(500, None, None, None), (None, " ".join(rng.choice(words) for _ in range(3000)), "en", "s4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(n, 1, 0) for n in range(100)] + [(200 + n, 0, 0) for n in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    library = Tokenizer.from_str(bpe.read_tokenizer(os.environ["TOKENIZER_DIR"]))
    texts = {}
    for r in sorted(packed, key=lambda r: r["start"]):
        texts.setdefault(r["doc_id"], []).extend(r["ids"])
    texts.pop(500, None)  # an empty text may pass or not
    kept = {400: 3, 401: 4}  # of copies, the longer and then the one with the smaller id
    assert texts.keys() - {402, 5} == (set(range(120)) | {400, None}) - {kept[400], 5}
    assert texts[7] == library.encode(prose[7], add_special_tokens=False).ids + [library.token_to_id("<|endoftext|>")]
    sequences = {}
    for r in sorted(packed, key=lambda r: r["position"]):
        assert r["offset"] == len(sequences.setdefault(r["sequence"], []))
        sequences[r["sequence"]] += r["ids"]
    assert max(map(len, sequences.values())) <= corpus_pipeline.SEQUENCE
    assert "9f8a" not in library.decode([i for t in texts.values() for i in t]).replace(" ", "")

    def unused(*_):
        raise AssertionError("a complete stage runs again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, unused) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, scratch).count() == len(packed)
