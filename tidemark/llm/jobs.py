"""Jobs of the subpackage: each reads whole tables of a folder and returns one row per document, page, vector or piece."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (fill_in_middle, language_id, licenses, line_dedup, mixing, near_vectors, ngram_join, packing, repetition,
                          sharding, storage, toxicity, vector_codes, warc)
from tidemark.session import ship_package


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the folder, with the package on the executors for those operators that run Python there."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of every document in a corpus order that keeps each source at its target weight."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "block", "release", "deadline", "slot", "place")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share 85 percent of their four-word shingles or more."""
    return ngram_join.near_duplicates(read(spark, data_dir, "documents"), words=4, percent=85)


def repetition_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rule."""
    return repetition.with_verdict(repetition.repetition_measures(read(spark, data_dir, "documents")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document: how many, where, and which."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("found", lambda x: x["is_phrase"])
    starts = F.transform(phrases, lambda x: x["start"].cast("bigint"))

    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share, and sign what is left of each document."""
    cut = line_dedup.drop_common_lines(read(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, equal payloads once, and list the records as they are read back."""
    pages = warc.with_revisits(read(spark, data_dir, "pages"))
    files = storage.stored(warc.write_archives(pages, storage.shared_folder(spark, "warc")), "warc-files")
    # One archive a task: an archive is streamed, however long it is.
    records = warc.read_archives(files.repartition(max(1, files.count()), "file")).where("kind <> 'gap'")

    def page(name: str) -> Column:
        return F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
                          page("refers_to").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count and component of every embedding among those of its label at a cosine of 0.98 or more."""
    found = near_vectors.near_vectors(read(spark, data_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 written shards of equal row counts, and list what lies where."""
    path = storage.shared_folder(spark, "shards")
    sharded = sharding.shuffle_into_shards(read(spark, data_dir, "documents"), shards=16)
    sharding.write_shards(sharded, path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(sharded.schema).parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """One document in five, by a checksum of its id, that classifiers must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its squared error and that of all with its label."""
    codes = vector_codes.encode_vectors(read(spark, data_dir, "embeddings"))
    signed = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = codes.rows.select("vec_id", "label", F.array_join(F.transform("entries", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
                             F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, x: total + x).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(signed).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out fifth; ``is_clear`` is false where two come close."""
    docs = read(spark, data_dir, "documents")
    model = language_id.learn_languages(docs.where(~held_out()))
    found = language_id.detect_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "is_clear")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, and sign each text and its restored original."""
    found = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    original = fill_in_middle.restored(F.col("fim_text"), F.col("form"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"), F.sha2(original.cast("binary"), 256).alias("restored_sha256"))
