"""Token alignment against a version that goes over all token pairs. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from shelfcast.llm import token_alignment
from shelfcast.llm.byte_bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def expected(texts):
    """The columns of each text, by the libraries' own tokens and all pairs of them."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tokens, b_tokens = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a_tokens.encode_special_tokens = True
    letters = byte_letters()
    rows, holders = [], Counter()
    for text in texts:
        full = (" " + text).encode() if text else b""
        a = [(i, bytes(map(letters.get, a_tokens.id_to_token(i)))) for i in a_tokens.encode(full.decode(), add_special_tokens=False).ids]
        b = []
        for i in b_tokens.encode(text) if text else []:
            piece = b_tokens.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_tokens.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(t for _, t in b) != full:
            a, b = [], []
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, t in tokens:
                own.append((i, at, at + len(t)))
                at += len(t)
            spans.append(own)
        links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if s < v and u < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in own if low < e <= high) for own in spans) for low, high in zip([0, *cuts], cuts)]
        holders.update(set(links))
        rows.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (x, _), count in holders.items():
        most[x] = max(most[x], count)
    return [(a, b, g, len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links), digest)
            for a, b, g, links, digest in rows]


@pytest.fixture(scope="module")
def texts():
    random.seed(9)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "é", "漢字", "'s", "word", "Über", "1234", "😀", "<|endoftext|>", "</s>", "<0x41>", ".", " of", "ſ", "\0"]
    found = ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(250)]
    return [*found, None, "", " ", "  ", "a ", "▁ is the mark of a space", "the the the", "the the the", "x" * 400, " ", "ﬁ"]


def test_alignment_matches_all_pairs(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "blocks", lambda batch: [batch.slice(i, 40) for i in range(0, batch.num_rows, 40)])
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, block int, `a.b` string")
    token_alignment.align(docs.repartition(2), FIRST, SECOND).write.parquet(str(tmp_path / "blocks"))
    found = token_alignment.with_pair_counts(spark.read.parquet(str(tmp_path / "blocks"))).collect()
    assert sorted(r["doc"]["block"] for r in found) == list(range(len(texts)))
    want = expected(texts)
    assert sum(w[0] > 0 for w in want) > 200
    for r in found:
        assert tuple(r[c] for c in COLUMNS) == want[r["doc"]["doc_id"]], texts[r["doc"]["doc_id"]]


def test_long_texts_are_aligned_in_sections(spark, texts, tmp_path, monkeypatch):
    long = [" ".join(t for t in texts if t), "\t".join(t for t in texts[:40] if t and "▁" not in t), "x" * 900 + " y",
            " ".join(t for t in texts[:120] if t), None, "a b"]
    monkeypatch.setattr(token_alignment, "SECTION", 100)
    monkeypatch.setattr(token_alignment, "blocks", lambda batch: [batch.slice(i, 1) for i in range(batch.num_rows)])
    token_alignment.align(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"), FIRST, SECOND).write.parquet(str(tmp_path / "blocks"))
    found = token_alignment.with_pair_counts(spark.read.parquet(str(tmp_path / "blocks"))).collect()
    want = expected(long)
    assert [w[0] > 0 for w in want] == [False, True, True, True, False, True]
    for r in found:
        assert tuple(r[c] for c in COLUMNS) == want[r["doc"]["doc_id"]]


def test_query_matches_all_pairs(spark, tiny):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect() if len(r["text"] or "") < 3000}
    found = {r["doc_id"]: r for r in token_alignment.document_token_alignment(spark, tiny).collect()}
    assert set(docs) <= set(found)
    for key, row in zip(docs, expected(list(docs.values()))):
        assert tuple(found[key][c] for c in (*COLUMNS[:4], COLUMNS[6])) == (*row[:4], row[6])


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_alignment.align(docs, FIRST, SECOND).write.parquet(str(tmp_path / "blocks"))
    assert token_alignment.with_pair_counts(spark.read.parquet(str(tmp_path / "blocks"))).collect() == []
