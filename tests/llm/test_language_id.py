"""Languages told apart by compression: odd texts, ties and held-out documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import jobs
from tidemark.llm.language_id import LanguageModel, detect_language, learn_languages

# Made-up words of two invented languages.
NORTH = "skarn holvik bjarne fjelda krusk stovren".split()
SOUTH = "amalue ocaria delio matua lisera panora".split()


def prose(words, seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(words, n))


def test_odd_texts_get_defined_results(spark):
    rows = [(i, prose(words, i), name) for i in range(20) for words, name in ((NORTH, "no"), (SOUTH, "so"))]
    rows += [(100, None, "so"), (101, prose(SOUTH, 3), None), (102, "", "no"), (103, "x" * 5000, "no"), (104, "x", "no")]
    schema = "doc_id bigint, text string, lang string, language int"
    model = learn_languages(spark.createDataFrame([(*row, 1) for row in rows], schema))
    assert model.languages == ["no", "so"] and not any(b"xxx" in text for text in model.dictionaries)
    texts = {"SKARN, Holvik! Bjarne; fjelda? krusk": "no", prose(SOUTH, 99, 20_000): "so", None: "und", "": "und", "12 -- 34 !": "und", "q": "no"}
    asked = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], schema)
    found = sorted(detect_language(asked, model).collect())
    assert [row.language for row in found] == list(texts.values())
    assert all(0 <= row.confidence <= 1 for row in found)
    assert [row.is_clear for row in found] == [True, True, False, False, False, False]


def test_models_without_a_choice(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert learn_languages(docs).languages == []
    assert [row.language for row in detect_language(docs, learn_languages(docs)).collect()] == ["und"]
    (row,) = detect_language(docs, LanguageModel(["en"], [b"tiny"])).collect()
    assert (row.language, row.confidence, row.is_clear) == ("en", 1.0, True)
    assert detect_language(docs.limit(0), learn_languages(docs.limit(0))).count() == 0


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
