"""Byte-level BPE against the tokenizers library. All texts are made up for the tests."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from shelfcast.llm import byte_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'s", "'re", "'", "''", " ", "  ", "\n", "\t", "a", "B", "re", "ll", "1", "٣", "é", "漢", "!", "?", "<|endoftext|>", "　",
         "\x85", "​", "the", "ing", "\x1c", "ǅ", "😀", "Ⅷ", "́", "ſ", "\U00010940", "\U000323b5", "\0"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(MODEL)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(MODEL)


def library_ids(library, texts):
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_ids_and_decoded_texts_equal_those_of_the_library(vocabulary, library):
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 14))) for _ in range(4000)]
    texts += ["a" * 5000, "".join(random.choices("abcdeinst", k=20000)), "漢字" * 3000, " " * 5000 + "x", "x" + "\n" * 999]
    encoder, decoder = byte_bpe.Encoder(vocabulary), byte_bpe.Decoder(vocabulary)
    ids = encoder.encode(texts)
    assert ids.to_pylist() == library_ids(library, texts)
    assert decoder.decode(ids).to_pylist() == texts
    broken = [[i] for i in range(200)]  # single bytes, most of them no UTF-8
    assert decoder.decode(byte_bpe.pa.array(broken, byte_bpe.pa.list_(byte_bpe.pa.int32()))).to_pylist() == [library.decode(i) for i in broken]


def test_names_of_added_tokens_can_be_ordinary_text(vocabulary, library):
    library.encode_special_tokens = True
    texts = ["a<|endoftext|>b", "<|endoftext|>"]
    assert byte_bpe.Encoder(vocabulary).encode(texts, added=False).to_pylist() == library_ids(library, texts)
    library.encode_special_tokens = False


def test_long_texts_are_cut_into_the_same_words_in_windows(vocabulary, monkeypatch):
    random.seed(6)
    encoder = byte_bpe.Encoder(vocabulary)
    text = "".join(random.choices(PARTS, k=4000)) + "x" * 300 + "".join(random.choices(PARTS, k=500))
    for window in (8, 50, 1000):
        assert list(encoder.long_text(text, window)) == encoder.words([text])[0]
    whole = encoder.encode([text, "a", text]).to_pylist()
    monkeypatch.setattr(byte_bpe, "BLOCK", 100)
    assert encoder.encode([text, "a", text]).to_pylist() == whole


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "two words", 5, "x"), (1, "two words", 5, "x"), (None, None, 6, None), (3, "", 7, "y")],
                                 "doc_id long, text string, tokens int, `a.b` string")
    found = byte_bpe.encode_texts(docs, MODEL).collect()
    assert sorted(map(str, (r["doc"] for r in found))) == sorted(map(str, docs.collect()))
    assert [(r["n_tokens"], r["decoded"]) for r in found] == [(2, "two words"), (2, "two words"), (0, ""), (0, "")]
    assert byte_bpe.encode_texts(docs.limit(0), MODEL).collect() == []


def test_query_returns_digests_of_ids_and_texts(spark, tiny, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    found = byte_bpe.document_bpe_tokens(spark, tiny).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for r in found:
        ids = np.array(library_ids(library, [texts[r["doc_id"]]])[0], dtype="<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == sha256(texts[r["doc_id"]].encode()).hexdigest()
