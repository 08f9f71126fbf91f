"""Stages of the corpus pipeline on small tables."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import sentence


def test_long_lines_stay_in_their_first_document(spark):
    passage, short = sentence(1, 51), sentence(2, 50)
    texts = [f"{sentence(10 + i)}\n{passage}\n{short}" for i in range(3)] + [f"{sentence(20)}\n{sentence(20)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = dict(corpus_pipeline.without_repeated_lines(spark, docs, "").collect())
    assert found == {0: texts[0], 1: f"{sentence(11)}\n{short}", 2: f"{sentence(12)}\n{short}", 3: texts[3]}


def test_sequences_follow_the_order_of_the_files(spark, tmp_out):
    # The second file is larger, so Spark reads it first.
    rows = spark.range(4200, numPartitions=2).selectExpr("id AS doc_id", "repeat(concat(id, ' sun moon '), if(id < 2100, 1, 9)) AS text")
    rows.write.parquet(f"{tmp_out}/docs")
    found = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_out}/docs"), "").collect()
    assert max(x.sequence_id for x in found if x.doc_id < 1000) < min(x.sequence_id for x in found if x.doc_id >= 3200)
    assert {x.doc_id for x in found} == set(range(4200))


def test_one_row_stays_of_each_group_whatever_its_ids(spark, tmp_out):
    copied, other, unique = sentence(1), sentence(2), sentence(3)
    rows = [(1, copied), (2, copied + " more"), (2, unique), (3, other), (3, other), (None, other), (None, sentence(4)), (None, sentence(4)),
            (5, ""), (6, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_out}/docs")
    found = corpus_pipeline.without_near_duplicates(spark, spark.read.parquet(f"{tmp_out}/docs"), "").collect()
    assert Counter(map(tuple, found)) == Counter([(1, copied), (2, unique), (3, other), (None, sentence(4)), (5, ""), (6, None)])
