"""Small tables with nulls, blanks, ties, repeats and clashing columns, against plain Python versions."""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (components, licenses, line_dedup, mixing, near_vectors, ngram_join, packing, repetition, sharding,
                          text_arrays, toxicity, warc)

WORDS = "sun moon star sky rain wind snow cloud river stone leaf root fire earth night day".split()
SCHEMA = "doc_id bigint, text string, source string, shard int, block string"


def sentence(seed, n=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared lines, blanks, a repeated row and a null id."""
    base = sentence(1, 200)
    texts = [base, base, base + " more", base.upper(), sentence(2), sentence(3) + "\nShared line\n" + sentence(4), None, "", "  \n ", "one",
             "x " * 300, *(f"{sentence(10 + i)}\n shared LINE \t" for i in range(11)), "All rights reserved. CC-BY", "öl und Öl"]
    rows = [(i, text, None if i % 7 == 3 else f"s{i % 3}", 5, "old") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base, "s1", 1, None)], SCHEMA)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (9, 8), (5, 5), (3, 1), (8, 7), (8, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(x) for x in found} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 7)} and len(found) == 6


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, words, percent):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    found = ngram_join.near_duplicates(docs, words, percent).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])


def test_repetition_counts_match_plain_python(docs):
    found = {row.doc_id: row for row in repetition.with_verdict(repetition.repetition_measures(docs)).collect()}
    for row in docs.where("doc_id is not null").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        got = found[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    assert not found[10].kept and not found[6].kept


def test_license_places(docs):
    found = {row.doc_id: row for row in licenses.scan_licenses(docs).collect()}
    assert [(x.label, x.start) for x in sorted(found[22].found, key=lambda x: x.start)] == [("reserved", 0), ("cc-by", 3)]
    assert found[6].n_words == 0 and found[6].found == [] and found[23].n_words == 3


def test_licences_that_are_only_mentioned_have_no_notice(spark):
    texts = ["We like the MIT License.", "Licensed under the Apache License, Version 1.1", "Licensed under the MIT license",
             "x Licensed under the Apache License, Version 2.0.", "the GNU General Public License"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[x.label for x in row.found] for row in found] == [[], [], ["mit"], ["apache-2.0"], ["gpl"]]


def test_notices_are_found_as_by_comparing_every_place(spark):
    rng = np.random.default_rng(4)
    notices = [*licenses.PHRASES, *licenses.NOTICES]
    texts = ["license " * 3000, "cc " * 50 + "by"]
    # Made-up files: notices with some words changed, cut off at either end or run into each other.
    for i in range(120):
        words = []
        for notice in rng.choice(len(notices), 3):
            own = list(notices[notice].words)
            for at in rng.choice(len(own), int(rng.integers(0, 1 + len(own) // 4)), replace=False):
                own[at] = str(rng.choice(["license", "software", "x"]))
            words += sentence(i, 3).split() * int(rng.integers(0, 2)) + own
        texts.append(" ".join(words[int(rng.integers(0, 4)) : len(words) - int(rng.integers(0, 4))]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    n_found = 0
    for row in licenses.scan_licenses(table).collect():
        words, want = row.text.split(), []
        for notice in notices:
            n, ahead = len(notice.words), notice.phrase_at
            for at in range(len(words)):
                if words[at : at + len(notice.phrase_words)] == notice.phrase_words:
                    start = at - ahead
                    share = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(notice.words)) / n
                    if share >= licenses.NOTICE_SHARE:
                        want.append((notice.label, notice in licenses.PHRASES, at, share))
        assert sorted(map(tuple, row.found)) == sorted(want)
        n_found += len(want)
    assert n_found > 200


def test_full_licence_texts_are_found(spark):
    # Shortened licence texts with a made-up owner.
    mit = """Copyright (c) 2020 A. Nobody

    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction. The above copyright notice and this permission notice
    shall be included in all copies or substantial portions of the Software."""
    gpl = """/* This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
    as published by the Free Software Foundation; either version 2 of the License, or any later version. */"""
    found = licenses.scan_licenses(spark.createDataFrame([(1, mit), (2, gpl)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [{x.label for x in row.found} for row in found] == [{"mit"}, {"gpl", "gpl-2.0"}]


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(docs, keep_first):
    found = {row.doc_id: row for row in line_dedup.drop_common_lines(docs, keep_first=keep_first).collect()}
    assert found[5].n_dropped == (0 if keep_first else 1) and found[5].n_lines == 3
    assert found[11].text == sentence(10) and found[6].text is None and found[8].text == "  \n "


def test_shards_hold_every_row_once(docs):
    found = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=500).collect()
    assert Counter((x.doc_id, x.text) for x in found) == Counter((x.doc_id, x.text) for x in docs.collect())
    slots = {k: sorted(x.slot for x in found if x.shard == k) for k in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("weights", [[5, 3, 1.5, 0.5], [19**0.5, *[1] * 19], [1, 1, 1], [2**0.5, 3**0.5, 1e-4]])
def test_mix_stays_within_one_block_of_the_weights(weights):
    # The first source to run out does so at the end, so the weights hold all the way.
    blocks = [max(1, int(20_000 * w / sum(weights))) for w in weights]
    slots = mixing.schedule(blocks, weights)
    n, share = np.zeros(len(weights)), np.array(weights) / sum(weights)
    whole = int(min(b / w for b, w in zip(blocks, weights, strict=True)) * sum(weights))
    for slot, (source, block, release, deadline) in enumerate(zip(*slots.values(), strict=True)):
        assert release <= slot < deadline and block == n[source]
        n[source] += 1
        assert slot >= whole or (abs(n - (slot + 1) * share) < 1 + 1e-5).all()
    assert n.tolist() == blocks


def test_mix_goes_on_without_sources_that_run_out():
    slots = mixing.schedule([10, 400, 200, 7, 0], [1, 2, 1, 0, 1])
    order = np.array(slots["source"])
    assert np.bincount(order).tolist() == [10, 400, 200, 7]
    assert set(order[-7:]) == {3} and set(order[:38]) == {0, 1, 2} and 0 not in order[41:]
    rest = order[41:600]
    assert all(abs((rest[:t] == 1).sum() - t * 2 / 3) < 2 for t in range(len(rest)))


def test_mix_places_every_row(docs):
    found = mixing.mix_sources(docs, block_rows=2)
    assert found.count() == docs.count() and found.columns.count("block") == 1
    assert found.select("source", "block", "slot").distinct().count() == found.select("slot").distinct().count()


def test_mix_blocks_hold_equal_row_counts(spark):
    rows = [(i if i < 900 else None if i < 950 else 7, f"text {min(i, 900)}", None if i % 3 else "a") for i in range(1000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes = Counter((row.source, row.block) for row in found)
    assert sizes == {("a", 5): 334 - 5 * 64, (None, 10): 666 - 10 * 64} | {("a", i): 64 for i in range(5)} | {(None, i): 64 for i in range(10)}
    assert Counter((x.doc_id, x.text, x.source) for x in found) == Counter(rows)


def test_toxicity_of_unseen_spellings(spark):
    clean = [sentence(i, 60) for i in range(150)]
    # The insults are made up for the test.
    toxic = [f"{sentence(i, 30)} {['blorgface', 'blorghead', 'blorgnose'][i % 3]} {sentence(i + 500, 30)}" for i in range(150)]
    model = toxicity.fit(pa.array(clean + toxic), np.repeat([0, 1], 150))
    texts = spark.createDataFrame([(sentence(900),), (sentence(901) + " blorgfeet",), (None,), ("",), (sentence(902) + " Blorghead!",)], "text string")
    scores = [row.toxicity for row in toxicity.score_toxicity(texts, model).collect()]
    # A known insult is toxic; an unseen spelling of it ranks above all that is clean.
    assert scores[4] > 0.5 > max(scores[0], scores[2], scores[3])
    assert scores[1] > 2 * max(scores[0], scores[2], scores[3])


def test_packing_round_trip(spark, docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    awkward = [(900, "a <|endoftext|> b<|endoftext|>"), (901, " " * 1_000_000 + "a"), (902, "\n" * 400_000)]
    docs = docs.where("doc_id <> 4").select("doc_id", "text").union(spark.createDataFrame(awkward, "doc_id bigint, text string"))
    pieces = packing.pack_documents(docs.coalesce(1), vocabulary, capacity=64).collect()
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    own = {}
    for p in sorted(pieces, key=lambda p: p.start):
        own.setdefault(p.doc_id, []).append(p.ids)
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(b"".join(own[row.doc_id]), dtype="<u4").tolist() == [*ids, 0]
    sequences = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 64 and len(sequences) == -(-sum(sequences.values()) // 64)


def test_salvage_skips_damage():
    records = [warc.record_bytes(f"urn:page:{i}", "http://a b/", "2024-01-01T00:00:00Z", f"<p>{i}".encode() * 50) for i in range(4)]
    # The second record is damaged on purpose, the third stands uncompressed.
    damaged = records[1][:40] + b"\0\0\0" + records[1][43:]
    file = records[0] + damaged + gzip.decompress(records[2]) + b"junk" + records[3] + records[0][:30]
    found = list(warc.salvage(pa.BufferReader(file)))
    assert [x["kind"] for x in found] == ["response", "gap", "response", "gap", "response", "gap"]
    assert sum(x["size"] for x in found) == len(file)
    assert found[4]["payload_digest"] == hashlib.sha1(b"<p>3" * 50).hexdigest()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(5, 16))
    vectors = [(centre[i % 5] + rng.normal(size=16) * 0.06).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, vectors[1], None),
                                                              (204, [float("nan")] * 16, 1), (205, [1.0, None], 1)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), label) for i, v, label in rows if i <= 200]
    for i, v, label in usable:
        near = [j for j, w, other in usable if j != i and other == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
        assert found[i].n_links == len(near)
        assert all(found[j].component_id == found[i].component_id for j in near)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(201, 206))


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert ngram_join.near_duplicates(empty).count() == sharding.shuffle_into_shards(empty).count() == 0
    assert mixing.mix_sources(empty).count() == line_dedup.drop_common_lines(empty).count() == licenses.scan_licenses(empty).count() == 0
    assert repetition.repetition_measures(empty).count() == 0


def test_slices_cut_between_documents():
    texts = pa.array(["ab cd", None, "", "é é", "x" * 50])
    assert [len(part) for part in text_arrays.text_slices(texts, 10)] == [4, 1]


def test_ordinary_texts_are_encoded_without_loading_the_slow_tokenizer(monkeypatch):
    loaded = []
    monkeypatch.setattr("tokenizers.Tokenizer", type("Tokenizer", (), {"from_file": staticmethod(loaded.append)}))
    encode = packing.byte_encoding.__wrapped__(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    assert encode("an ordinary text") and not loaded
