"""Texts rearranged for filling in the middle, against a version for one text at a time. All texts are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fill_middle

SCHEMA = "doc_id long, text string, position int, `a.b` string"


def expected(name, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    digest = sha256(f"42:{'' if name is None else name}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, n)))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    parts = ["word", "漢字", " ", "\n\n", "\t", "é", " a", "<P", ">", "\x85", "😀", "x" * 30]
    texts = ["".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "\n", "one", "<P> in the text", "<M>", "long 漢字 " * 5000, "ü" * 9000]
    found = [(i, t, i, "x") for i, t in enumerate(texts)]
    return [*found, found[7], found[7], (None, "without an id", 1, None), (None, "without an id", 2, None), (None, None, 3, None)]


@pytest.mark.parametrize("size", [16, 1 << 16])
def test_texts_match_those_made_one_by_one(spark, rows, size):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = fill_middle.fill_in_middle(docs, size=size).collect()
    assert sorted(map(str, (r["doc"] for r in found))) == sorted(map(str, docs.collect()))
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc"]["doc_id"], r["doc"]["text"])
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}


def test_documents_are_restored_from_pieces(spark, rows):
    found = fill_middle.digests(spark.createDataFrame(rows, SCHEMA), size=50).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["doc"]["text"] or ""
        assert r["restored_sha256"] == sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == sha256(expected(r["doc"]["doc_id"], text)[-1].encode()).hexdigest()


def test_query_returns_a_row_for_each_document(spark, tiny):
    found = fill_middle.document_fill_in_middle(spark, tiny)
    texts = spark.read.parquet(f"{tiny}/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("restored_sha256"))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert found.select("doc_id", "restored_sha256").exceptAll(texts).count() == 0 and found.count() == texts.count()


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
