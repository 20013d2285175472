"""What the queries over a whole corpus return, against brute-force versions on the smallest tables."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from shelfcast.llm import decontaminate, exact_dedup, license_scan, line_dedup, near_dedup, quality, repeats, sharding, tokens

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_exact_copies(spark, tiny, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text].append(key)
    found = by_id(exact_dedup.document_copies(spark, tiny))
    assert {k: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for k, r in found.items()} == {
        k: (max(groups[t]), len(groups[t]), k == max(groups[t]), digest(t)) for k, t in texts.items()}


def test_repeated_passages(spark, tiny, texts):
    data = {k: t.encode() for k, t in texts.items()}
    seen = Counter(hash(d[i:i + 200]) for d in data.values() for i in range(len(d) - 199))
    found = by_id(repeats.document_repeats(spark, tiny))
    assert set(found) == set(data)
    for k, d in data.items():
        cut = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[hash(d[i:i + 200])] > 1:
                cut[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, gone in zip(d, cut) if not gone)
        spans = len(re.findall(b"\1+", bytes(cut)))
        r = found[k]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(d), sum(cut), spans, digest(kept)), k


def test_shards_hold_equal_bytes(spark, tiny, texts):
    found = by_id(sharding.document_shards(spark, tiny))
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for k, text in texts.items():
        r, data = found[k], text.encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert set(size) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(Counter(texts.values()).items(), key=lambda item: item[1] * (len(item[0].encode()) + 1))
    assert max(size.values()) - min(size.values()) <= largest[1] * (len(largest[0].encode()) + 1)


def test_licence_phrases(spark, tiny, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    found = by_id(license_scan.document_licenses(spark, tiny))
    for k, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        r, labels = found[k], sorted({label for _, label in places})
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(labels))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(labels) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_line_blocks_of_earlier_documents_are_cut(spark, tiny, texts):
    found = by_id(line_dedup.document_line_blocks(spark, tiny))
    earlier, cut = set(), 0
    for k in sorted(texts):
        lines = texts[k].split("\n")
        runs = []
        for i in range(len(lines)):
            size, end = 0, i
            while end < len(lines) and size < line_dedup.MIN_BLOCK:
                size, end = size + len(lines[end]), end + 1
            if size >= line_dedup.MIN_BLOCK:
                runs.append((i, end, tuple(line.strip(" ") for line in lines[i:end])))
        gone = {i for b in found[k]["blocks"] for i in range(b["start"], b["end"])}
        for start, end, run in runs:
            if run in earlier:
                assert set(range(start, end)) <= gone, (k, start, end)
                cut += 1
        earlier |= {run for _, _, run in runs}
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        assert (found[k]["n_lines"], found[k]["n_removed"], found[k]["kept_sha256"]) == (len(lines), len(gone), digest(kept))
    assert cut


def test_pipeline_returns_tokens_of_what_every_stage_keeps(spark, tiny, texts):
    found = by_id(corpus_pipeline.run(spark, tiny))
    tokenizer = tokens.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for k, r in found.items():
        assert b"".join(tokenizer.texts[i] for i in r["tokens"]).decode() == (" " + texts[k] if texts[k] else "")
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    benchmark, labels = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("benchmark", "labels"))
    good = quality.drop_rejected(docs, labels)
    assert good.columns == docs.columns
    classes = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(exact_dedup.drop_exact_copies(good)).collect()}
    clean = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).select("doc_id").collect()}
    assert len({classes[k] for k in found}) == len(found) and set(found) <= clean
    assert len(found) >= 0.9 * len({classes[k] for k in classes if k in clean})
