"""From raw documents to packed training sequences, in stages that each store their result.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents`` of a folder.  A stage takes
(spark, docs, data_dir), where docs is read from files, and returns what goes on; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, line_dedup, mixing, ngram_join, packing, storage, toxicity
from tidemark.session import ship_package


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, by a model learned from the table ``labels``.

    Null and empty texts hold nothing toxic and stay.
    """
    ship_package(spark)
    model = toxicity.learn_toxicity(docs, jobs.read(spark, data_dir, "labels").where(~jobs.held_out()))
    scored = toxicity.score_toxicity(docs, model)
    blank = F.coalesce(F.btrim("text"), F.lit("")) == ""
    return scored.where(blank | (F.col("toxicity") < 0.5)).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that documents share in the first of them alone: those of over 50 words, and others that ten share.

    Lines of less than 30 characters recur by chance and stay.  Documents with nothing left go; those that were
    empty before stay.
    """
    cut = line_dedup.drop_common_lines(docs, min_docs=10, min_chars=30, keep_first=True, long_words=50)
    cut = cut.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.BLANKS)) != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 percent of its five-word shingles: that with the smallest id.

    Rows count one by one, also where they share an id.  A row without an id stays only where no other of its group
    has one.  Rows without words are in no group.
    """
    ship_package(spark)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = docs.select("*", place.alias("_place"), F.xxhash64("doc_id", "text").alias("_key"))
    groups = ngram_join.near_duplicates(placed, words=5, percent=80, id_column="_key")
    groups = groups.where("n_shingles > 0").select("_key", "component_id").distinct()
    members = storage.stored(placed.select("_place", "_key", "doc_id").join(groups, "_key"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_place"))["_place"]
    kept = members.groupBy("component_id").agg(first.alias("_place"))
    others = members.join(kept, "_place", "left_anti").select("_place")
    return placed.join(others, "_place", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the corpus so that each stretch of it holds the sources by their target weights."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack neighbouring documents into sequences of 1,024 tokens, numbered in the order of the mix."""
    ship_package(spark)
    return packing.pack_documents(storage.in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages; each result is written to the shared folder and read from there by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
