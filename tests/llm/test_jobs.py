"""Result columns of the jobs over whole tables, against plain versions; all texts and pages are made up for the test."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_operators import sentence
from tidemark.llm import jobs

SPACE = " \t\n\x0b\x0c\r"
SCHEMAS = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint", "labels": "doc_id bigint, quality int, toxic int",
           "pages": "page_id bigint, url string, html string", "embeddings": "vec_id bigint, embedding array<float>, label int"}
ALL_JOBS = [jobs.source_mix, jobs.near_duplicate_documents, jobs.repetition_rule, jobs.license_scan, jobs.common_line_removal, jobs.page_archives,
            jobs.near_duplicate_vectors, jobs.shuffled_shards, jobs.toxicity_scores, jobs.packed_sequences, jobs.compressed_vectors,
            jobs.document_languages, jobs.fill_in_middle_texts]
SHARED = [" Subscribe to our LETTER today \t", "subscribe to our letter today"]
TEXTS = [None, "", " \n ", "one", "Released under CC BY; all rights\nreserved. GNU General Public License!", "cc by cc by", "a # b * $ c & d | <e>",
         "\n".join([sentence(1, 30), sentence(1, 30), "", "  ", sentence(2, 30)]), sentence(3, 20) + " " + sentence(3, 20) + " " + sentence(4, 20),
         "É é é\x00x y z", *(f"{sentence(10 + i, 60)}\n{SHARED[i % 2]}\nend {i}" for i in range(12))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(1)
    page = "<p>" + "é" * 700
    tables = {
        "documents": [(i, text, (None, "en", "fr")[i % 3], f"s{i % 3}", len(text or "")) for i, text in enumerate(TEXTS)],
        "labels": [(i, 1, i % 2) for i in range(len(TEXTS))] + [(500, None, None)],
        "pages": [(i, None, html) for i, html in enumerate([page, None, "", page, "short", "short", page, page + "x"])],
        "embeddings": [(i, rng.normal(size=8).tolist() if i % 5 else None, None if i % 3 else 1) for i in range(30)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def by_document(df):
    rows = {row.doc_id: row for row in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [(rows[i], text or "") for i, text in enumerate(TEXTS)]


def test_repetition_columns(spark, folder):
    for row, text in by_document(jobs.repetition_rule(spark, folder)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_license_columns(spark, folder):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row, text in by_document(jobs.license_scan(spark, folder)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and 0 <= row.score <= 1


def test_common_line_columns(spark, folder):
    def key(line):
        return re.sub("[A-Z]", lambda x: x[0].lower(), line.strip(SPACE))

    found_in = Counter(k for text in TEXTS for k in {key(line) for line in (text or "").split("\n")})
    for row, text in by_document(jobs.common_line_removal(spark, folder)):
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or found_in[key(line)] < 10]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (
            len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_archive_columns(spark, folder):
    html = ["<p>" + "é" * 700, "", "", "<p>" + "é" * 700, "short", "short", "<p>" + "é" * 700, "<p>" + "é" * 700 + "x"]
    for row in jobs.page_archives(spark, folder).collect():
        data = html[row.page_id].encode()
        revisit = row.page_id in (0, 3)
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == (
            len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 6 if revisit else None)


def test_shard_columns(spark, folder):
    rows = by_document(jobs.shuffled_shards(spark, folder))
    for row, text in rows:
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
    slots = {k: sorted(row.slot for row, _ in rows if row.shard == k) for k in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_toxicity_ignores_held_out_labels(spark, folder, tmp_path):
    rows = by_document(jobs.toxicity_scores(spark, folder))
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and row.predicted == (row.score >= 0.5) for row, _ in rows)
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labels.withColumn("toxic", (labels.toxic + jobs.held_out().cast("int")) % 2).write.parquet(f"{tmp_path}/labels.parquet")
    assert [(row.doc_id, row.score) for row, _ in by_document(jobs.toxicity_scores(spark, str(tmp_path)))] == [(row.doc_id, row.score) for row, _ in rows]


def test_vector_code_columns(spark, folder):
    rows = jobs.compressed_vectors(spark, folder).collect()
    assert sorted(row.vec_id for row in rows) == [i for i in range(30) if i % 5]
    assert all(re.fullmatch("[0-9a-f]{8}", row.code) for row in rows) and len({row.codebooks_sha256 for row in rows}) == 1
    for labelled in (True, False):
        group = [row for row in rows if (row.vec_id % 3 == 0) == labelled]
        assert {row.label_error for row in group} == {sum(row.error for row in group)}


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
