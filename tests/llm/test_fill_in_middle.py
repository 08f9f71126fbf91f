"""Rearranged texts against a plain version, and back to the original."""

import hashlib
import re

from pyspark.sql import functions as F

from tidemark.llm.fill_in_middle import fill_in_middle, restored

TEXTS = [None, "", " ", "one", "  one two\n", "a b c d e f g", "ünï cödé\t x   y", "has a <M> marker", "a\x00b \x0b\x0c c",
         " " * 70_000 + "x", "x" + " " * 70_000, "word " * 30_000, "< P> <P <S M>", "日本 語\r\n\r\n文"]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    start, end = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    prefix, middle, suffix = ("".join(x) for x in (units[:start], units[start:end], units[end:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_texts_match_plain_version_and_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "old") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[4], (None, "a b c", None)], "doc_id bigint, text string, form string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("fim_text"), F.col("form"))).collect()
    assert len(found) == len(rows) + 2
    assert {row.form for row in found} == {"plain", "spm", "psm"}
    for row in found:
        assert (row.n_units, row.form, row.fim_text, row.prefix_chars, row.middle_chars) == plain_version(row.doc_id, row.text)
        assert row.back == (row.text or "")


def test_empty_table(spark):
    found = fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"))
    assert found.columns == ["doc_id", "text", "n_units", "form", "fim_text", "prefix_chars", "middle_chars"] and found.count() == 0
