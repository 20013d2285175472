"""Corpus operators against brute-force versions, on small texts made up for the tests.

The rows hold nulls, empty texts, repeated rows and columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import (decontaminate, exact_dedup, fixity, license_scan, line_dedup, near_dedup, quality, repeats, sharding,
                           tokens)
from shelfcast.llm.components import join_components
from shelfcast.llm.suffixes import repeated_windows
from shelfcast.llm.text_arrays import word_hashes
from shelfcast.session import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row int, `a.b` int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


def prose(seed, n):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghijklmnopé", k=random.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    return [base, base, base, " ".join(edited), prose(2, 90), f"{prose(3, 30)} {base[:420]} {prose(4, 30)}", None, "", "", "Ünïcode ONLY",
            "a" * 700, prose(5, 300), f"Start, {prose(6, 12)}. End", "Licensed under the Apache License, Version 2.0. All Rights Reserved; cc-by CC BY 4.0",
            "GNU General Public License, version 3", "!!! ..."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 4 else None, t, "en", f"s{i % 2}" if i else None, "x", 7, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # the last row is a repeated one


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_exact_groups(docs, texts):
    found = rows_of(exact_dedup.exact_groups(docs, salts=2))
    groups = Counter(r["doc"]["text"] or "" for r in found)
    assert len(found) == len(texts) + 1 and all(r["group_size"] == groups[r["doc"]["text"] or ""] for r in found)
    assert sum(r["kept"] for r in found) == len(groups)
    assert {r["keep_id"] for r in found if r["doc"]["text"] == texts[0]} == {2}
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_shards_keep_copies_together_and_balance_bytes(spark, docs):
    loads = np.random.default_rng(3).random((3000, 3))
    loads /= loads.sum(axis=0)
    full = np.bincount(sharding.pack(loads, 8), loads[:, 0], 8)
    assert full.max() - full.min() < 1e-3
    found = rows_of(sharding.assign_shards(docs, shards=3))
    for shard in {r["shard"] for r in found}:
        own = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert len(found) == docs.count() and sharding.assign_shards(docs.limit(0)).count() == 0


def test_contamination_counts_covered_words(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[10:35])), (2, " ".join(texts[11].split()[:4])), (3, None), (4, "..."), (1, texts[4])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    for r in rows_of(decontaminate.contamination(docs, benchmark)):
        w, hit, seen = words(r["doc"]["text"]), set(), set()
        for run, owners in windows.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k:k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    seen |= owners
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(map(str, seen)))
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_contamination_in_blocks_of_windows(docs, texts, monkeypatch):
    items = [(i, t) for i, t in enumerate(texts[:6])]
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    shuffled = docs.repartition(5)
    whole = sorted(map(str, decontaminate.contamination(shuffled, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 150)
    assert sorted(map(str, decontaminate.contamination(shuffled, benchmark).collect())) == whole


def test_repeats_of_texts_without_ids_and_with_equal_checksums(spark):
    shared, seen = prose(20, 60), {}
    for i in range(400_000):
        text = f"{shared} {i}"
        if seen.setdefault(zlib.crc32(text.encode()), text) != text:
            break
    other = seen[zlib.crc32(text.encode())]
    rows = [(None, text), (None, other), (None, f"{prose(21, 50)} {i}"), (None, None)]
    found = {r["doc"]["text"]: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    cut = len(os.path.commonprefix([text, other]).encode())
    assert [(found[t]["n_bytes"], found[t]["n_removed"]) for _, t in rows] == [(len((t or "").encode()), cut if t in (text, other) else 0) for _, t in rows]


def test_license_scan(docs):
    found = {r["doc"]["doc_id"]: r for r in rows_of(license_scan.license_scan(docs))}
    apache = found[13]
    assert apache["phrases"] == ["all rights reserved", "cc by", "cc by"] and (apache["first_word"], apache["last_word"]) == (8, 13)
    assert [d["label"] for d in apache["detections"]] == ["apache-2.0", "cc-by", "cc-by-4.0"]
    assert found[14]["phrases"] == ["general public license"] and [d["label"] for d in found[14]["detections"]] == ["gpl-3.0"]
    assert all(found[i]["detections"] == [] for i in (0, 6, 7))
    assert license_scan.license_scan(docs.limit(0)).count() == 0


def test_short_forms_of_licences(spark):
    forms = {"0BSD": "0bsd", "BSD-0-Clause": "0bsd", "AGPL": "agpl-3.0", "AGPL3": "agpl-3.0", "AGPLv3": "agpl-3.0", "GPL2": "gpl-2.0",
             "GPLv2": "gpl-2.0", "GPL v2": "gpl-2.0", "GPL3": "gpl-3.0", "GPLv3": "gpl-3.0", "GPL-3.0": "gpl-3.0", "LGPL": "lgpl",
             "LGPL2": "lgpl", "LGPL3": "lgpl", "LGPLv2": "lgpl", "LGPLv2.1": "lgpl", "LGPLv3": "lgpl", "GPLv3, GPL 3": "gpl-3.0 gpl-3.0"}
    rows = [(form, before + form) for form in forms for before in ("", "licensed under the ")]
    found = rows_of(license_scan.license_scan(spark.createDataFrame(rows, "form string, text string")))
    assert len(found) == len(rows)
    for r in found:
        assert " ".join(d["label"] for d in r["detections"]) == forms[r["doc"]["form"]]
        assert r["detections"][0]["weight"] == (0.9 if r["doc"]["text"].startswith("licensed") else 0.6)


def test_licences_are_found_by_their_text(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                        "derived from this software without",
        "apache-2.0": "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                      "perpetual, worldwide, non-exclusive",
        "gpl-2.0": "The licenses for most software are designed to take away your\nfreedom to share and change it. By contrast",
        "gpl-3.0": "The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.",
        "agpl-3.0": "The GNU Affero General Public License is a free, copyleft license for\nsoftware and other kinds of works, specifically",
        "unlicense": "This is free and unencumbered software released into the public domain."}
    found = rows_of(license_scan.license_scan(spark.createDataFrame(list(texts.items()), "doc_id string, text string")))
    assert {r["doc"]["doc_id"]: [d["label"] for d in r["detections"]] for r in found} == {label: [label] for label in texts}


def test_near_duplicates(docs):
    found = {r["doc"]["doc_id"]: r for r in rows_of(near_dedup.near_duplicate_classes(docs))}
    assert {i for i, r in found.items() if r["class_id"] == 0} == {0, 1, 2, 3}
    assert found[0]["class_size"] == 5 and found[0]["keep_id"] == 3
    assert {i for i, r in found.items() if r["class_id"] == 6} == {6, 7, 8}
    assert all(found[i]["class_size"] == 1 for i in (5, 9, 10, 11, 12))
    assert near_dedup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_document_of_each_class_stays(spark):
    texts = [prose(i, 80) for i in range(2)]
    rows = [(None, texts[0]), (None, f"{texts[0]} again"), (None, texts[0]), (7, texts[1]), (7, f"{texts[1]} again"), (7, texts[1]), (3, texts[1])]
    found = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["7", "None"]


def test_near_copies_among_unlike_texts_with_the_same_boilerplate(spark):
    start = prose(50, 100)
    texts = [f"{start} {prose(1000 + i // 2, 2)} {prose(2000 + i // 2 + 1000 * (i % 2), 6)}" for i in range(120)]
    texts += [f"{start} {prose(5000 + i, 12)}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 if i < 120 else i for i in range(320)}


def test_chains_of_edited_copies_stay_in_one_class(spark):
    rows = []
    for chain in range(12):
        text = prose(200 + chain, 100).split()
        for version in range(16):
            for edit in range(2):
                text[((2 * version + edit) * 37 + 11) % 100] = f"edit{version}x{edit}"
            rows.append((100 * chain + version, " ".join(text)))
    found = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 100 for i, _ in rows}


def test_sampling_estimates_weighted_similarity():
    idf, pool = np.ones(near_dedup.BUCKETS, dtype=np.float32), near_dedup._pool()
    left = [prose(i, 400) for i in range(60)]
    right = [" ".join(t.split()[:360]) for t in left]  # nine tenths of the shingles
    a, b = (near_dedup.sketch(pa.array(t), idf, pool) for t in (left, right))
    assert abs((a == b).mean() - 0.9 ** near_dedup.ROWS) < 0.08
    exact = near_dedup.similarities(pa.array(left), pa.array(right), idf)
    assert np.allclose(exact, 356 / 396, atol=0.01)


def test_repeated_passages(docs, monkeypatch):
    wanted = Counter()
    for r in rows_of(docs):
        data = (r["text"] or "").encode()
        wanted.update(data[k:k + 200] for k in range(len(data) - 199))
    for runs in (repeats.SHARD_RUNS, 1):
        monkeypatch.setattr(repeats, "SHARD_RUNS", runs)
        for r in rows_of(repeats.without_repeats(docs)):
            data = (r["doc"]["text"] or "").encode()
            cut = set().union(*(range(k, k + 200) for k in range(len(data) - 199) if wanted[data[k:k + 200]] > 1))
            kept = bytes(b for i, b in enumerate(data) if i not in cut)
            assert (r["n_removed"], r["kept_sha256"]) == (len(cut), hashlib.sha256(kept).hexdigest())
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_lines_repeated_in_a_row_are_cut(spark):
    random.seed(8)
    rows = [(n, "".join(random.choices("abcdefghijklmnop", k=n - 1) + ["\n"]) * 4) for n in (136, 137, 138)]
    found = rows_of(repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r["doc"]["doc_id"]: r["n_removed"] for r in found} == {n: 4 * n for n, _ in rows}


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "a"])
def test_repeated_windows(letters):
    random.seed(len(letters))
    for _ in range(60):
        data, size = "".join(random.choices(letters, k=random.randint(0, 300))).encode(), random.choice([8, 13, 40])
        seen = Counter(data[i:i + size] for i in range(len(data) - size + 1))
        found = repeated_windows(np.frombuffer(data, dtype=np.uint8), size)
        assert found.tolist() == [i + size <= len(data) and seen[data[i:i + size]] > 1 for i in range(len(data))]


def test_line_blocks_are_cut_from_the_later_document(spark):
    shared = [prose(i, 15) for i in range(20, 24)]
    rows = [(3, "\n".join([prose(30, 9), *shared, "end"])), (1, "\n".join(["top", *shared])), (2, "top\nend"), (None, None), (5, "top\nend")]
    found = {r["doc"]["doc_id"]: r for r in rows_of(line_dedup.repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")))}
    assert found[1]["blocks"] == [] and found[2]["blocks"] == [] and found[5]["kept_text"] == "top\nend" and found[None]["kept_text"] == ""
    assert found[3]["blocks"] == [{"start": 1, "end": 5}] and found[3]["kept_text"] == f"{prose(30, 9)}\nend"
    assert line_dedup.patience_blocks([1, 2, 3, 4, 5], [9, 2, 3, 8, 4, 5]) == [(1, 3), (4, 6)]


def test_passages_that_occur_twice_are_cut(spark):
    passage = [prose(i, 15) for i in range(40, 44)]
    twice = ["top", *passage, "between", *passage, "end"]
    rows = [(1, "\n".join(twice)), (2, "\n".join(["a", *passage, "b"])), (3, "\n".join(["c", *passage, "d", *passage, "e"]))]
    found = {r["doc"]["doc_id"]: r["kept_text"] for r in rows_of(line_dedup.repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")))}
    assert found == {1: rows[0][1], 2: "a\nb", 3: "c\nd\ne"}


def test_passages_are_found_whose_lines_occur_alone_before(spark):
    passage = [prose(i, 15) for i in range(60, 64)]
    texts = [*(f"{prose(70 + i, 5)}\n{line}\n{prose(80 + i, 5)}" for i, line in enumerate(passage)), "\n".join(["a", *passage, "b"]), "\n".join(["c", *passage, "d"])]
    found = rows_of(line_dedup.repeated_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {r["doc"]["doc_id"]: r["kept_text"] for r in found} == dict(enumerate([*texts[:5], "c\nd"]))


def test_passages_of_short_lines_are_cut(spark):
    verse = [f"    {prose(i, 2)[:12]}" for i in range(90, 105)]  # under 200 characters without the indent
    rows = [(i, "\n".join([f"a{i}", *verse, f"b{i}"])) for i in range(3)]
    found = rows_of(line_dedup.repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r["doc"]["doc_id"]: r["kept_text"] for r in found} == {0: rows[0][1], 1: "a1\nb1", 2: "a2\nb2"}


def test_audit_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", prose(i, 80) if i != 5 else None) for i in range(2500)], "page_id long, url string, html string")
    records = fixity.archive_records(pages).cache()
    replica = records.where("page_id <> 7").selectExpr("archive", "offset", "page_id", "if(page_id = 2400, 'x', record) AS record")
    assert {(r["page_id"], r["state"]) for r in rows_of(fixity.audit(records, replica))} == {(7, "missing"), (2400, "changed")}
    assert fixity.audit(records, records).count() == 0 and fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_archives_are_written_and_read_as_warc_files(spark, tmp_path):
    odd = "a page about WARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(i, f"http://x/{i}" if i else None, [prose(i, 20), odd, None, "é漢字", odd][i % 5]) for i in range(2100)] + [(None, "http://y", "x"), (3, "http://x/3", "é漢字")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = fixity.archive_records(pages, "2024-05-01T12:00:00Z")
    fixity.write_archives(records, str(tmp_path / "original"))
    found = fixity.read_archives(spark, str(tmp_path / "original"))
    assert found.count() == len(rows) and found.exceptAll(records.select(*found.columns)).count() == 0
    assert all("\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in r["record"] for r in found.collect())
    files = list((tmp_path / "original").glob("archive=1/*.txt"))
    assert len(files) == 1
    data = files[0].read_bytes()
    at = data.index(b"<urn:sha256:", 5000)
    files[0].with_name(f".{files[0].name}.crc").unlink()
    files[0].write_bytes(data[:at] + b"!" + data[at + 1:])  # made up: one damaged byte in a header
    damaged = rows_of(fixity.audit(records, fixity.read_archives(spark, str(tmp_path / "original"))))
    assert [r["state"] for r in damaged] == ["changed"] and damaged[0]["archive"] == 1


def test_tokens_restore_every_text_with_the_best_segmentation(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = rows_of(tokens.tokenize(docs, model))
    assert all(r["restored"] for r in found) and {r["n_tokens"] for r in found if not r["doc"]["text"]} == {0}
    tokenizer = tokens.Tokenizer.load(model)
    odd = ["  two  spaces ", "▁marker\t\n\U0001F600", "x"]
    assert [t.decode() for t in tokenizer.decode(tokenizer.encode(odd)).to_pylist()] == odd
    score = {int(i): s for i, s in zip(tokenizer.ids, tokenizer.score)}
    piece = {tokenizer.texts[i]: s for i, s in score.items()}
    for unit in {" " + w for t in texts for w in (t or "").split()[:40]}:
        data, best = unit.encode(), [0.0]
        for end in range(1, len(unit.encode()) + 1):
            best.append(max([best[-1] + tokens.BYTE_SCORE, *(best[k] + piece[data[k:end]] for k in range(end) if data[k:end] in piece)]))
        ids, _ = tokenizer.segment([data])
        assert sum(score.get(int(i), tokens.BYTE_SCORE) for i in ids) == pytest.approx(best[-1])


def test_quality_on_held_out_documents(spark):
    """Made-up texts: shouting is of low quality, and one invented insult makes a text toxic."""
    rows = []
    for i in range(600):
        text = prose(i, 40)
        rows.append((i, text.upper() + "!!" if i % 5 == 0 else text + " grumblehead" if i % 7 == 0 else text, "en", f"s{i % 4}"))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 7 == 0 and i % 5 != 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    found = {r["doc"]["doc_id"]: r["kept"] for r in rows_of(quality.judge(docs, labels))}
    right = [found[i] == bool(i % 5 and i % 7) for i in range(400, 600)]
    assert len(found) == 601 and np.mean(right) > 0.95
    assert quality.judge(docs.limit(0), labels).count() == 0 and quality.judge(docs, labels.limit(0)).where("kept").count() == 601


def test_words_end_where_texts_end():
    hashes, bounds = word_hashes(pa.array(["ab", "ab cd", None, "AB"]))
    assert bounds.tolist() == [0, 1, 3, 3, 4] and hashes[0] == hashes[1] == hashes[3] != hashes[2]


def family(seed, pairs, shared=150, own=45):
    """Texts that share boilerplate, each with a nearly equal copy."""
    base, found = prose(seed, shared), []
    for i in range(pairs):
        text = f"{base} {prose(seed + i + 1, own)}".split()
        found += [" ".join(text), " ".join([*text[:3], "edited", *text[4:]])]
    return found


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 8)  # many parts in each group
    one_class = [" ".join([*prose(900, 100).split()[:-1], f"number{i}"]) for i in range(40)]
    texts = [*family(1000, 30), *one_class, *family(3000, 5, own=20), prose(5000, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    idf = near_dedup.word_weights(docs.select("text"))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    similar = near_dedup.similarities(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)), idf) >= near_dedup.SIMILARITY
    links = [p for p, s in zip(pairs, similar) if s]
    assert len(links) > 700 and sum(found[i] == found[j] for i, j in links) >= 0.99 * len(links)
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert all(found[i] >= label[i] for i in found)  # no class is larger than the links make it


def test_groups_with_many_copies_take_no_more_jobs(spark):
    def jobs(pairs):
        spark.sparkContext.setJobGroup(f"pairs-{pairs}", "")
        near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(family(7000, pairs))), "doc_id long, text string")).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"pairs-{pairs}"))

    assert jobs(60) <= 1.4 * jobs(10)


def test_near_duplicates_take_few_shuffles(spark):
    changed = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    texts = [*family(7000, 30), *(" ".join([*prose(900, 100).split()[:-1], f"number{i}"]) for i in range(40))]
    docs, tracker = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.sparkContext.statusTracker()
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("shuffles", "")
        near_dedup.near_duplicate_classes(docs).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    stages = {s for job in tracker.getJobIdsForGroup("shuffles") for s in tracker.getJobInfo(job).stageIds}
    assert 10 < sum(info.numCompletedTasks == 20 for info in map(tracker.getStageInfo, stages) if info) <= 28


def test_components_of_chains_stars_and_rings(spark):
    chain, star, ring = [(i, i + 1) for i in range(60)], [(150, i) for i in range(100, 200) if i != 150], [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    labels = spark.range(400).selectExpr("id AS node", "id AS label")
    scratch = [Scratch(spark, "components") for _ in range(2)]
    labels = join_components(labels, spark.createDataFrame([*chain, *star, *ring, (350, 350)], "a long, b long"), scratch[0])
    assert {len(v) for v in members(labels)} == {61, 100, 9, 1}
    labels = join_components(labels, spark.createDataFrame([(7, 120), (399, 304), (8, 9)], "a long, b long"), scratch[1])
    found = members(labels)
    assert {*range(61), *range(100, 200)} in found and {*range(300, 309), 399} in found and len(found) == 400 - 160 - 9


def members(labels):
    found = {}
    for r in labels.collect():
        found.setdefault(r["label"], set()).add(r["node"])
    assert all(label in nodes for label, nodes in found.items())
    return list(found.values())
