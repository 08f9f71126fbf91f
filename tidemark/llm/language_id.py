"""Tell a text's language by compression: the dictionary that shortens it most is in its language.

Each language has a zstandard dictionary of raw text.  A text is compressed a few kilobytes at a time, so that all of a
long text has the dictionary in reach, and the sizes are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

#: Documents that a dictionary is taken from, their largest size, and the dictionary's.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 32 << 10
#: How much of a text is compressed at once.
PIECE_BYTES = 2048
LEVEL = 9
#: Languages whose sizes differ by less than this share are not told apart.
NARROW = 0.01
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Dictionaries by language, from the most to the least frequent one."""

    languages: list[str]
    dictionaries: list[bytes]


def letters_only(text: Column) -> Column:
    """Lower-case words of a text, with one space around each."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Take a dictionary for every language that ``docs`` names, from up to ``SAMPLE_DOCUMENTS`` different texts.

    Rows without text or language teach nothing, and texts over ``SAMPLE_CHARS`` characters only count towards how
    frequent their language is.  Copies of a text are taken once.
    """
    known = docs.select(F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text")).where(
        "language is not null and text is not null")
    short = known.where(F.length("text") <= SAMPLE_CHARS).withColumn("hash", F.xxhash64("text"))
    # The least hash of each bucket: a fixed number of rows for each language, however many documents it has.
    chosen = short.groupBy("language", F.pmod("hash", F.lit(SAMPLE_DOCUMENTS)).alias("bucket")).agg(F.min("hash").alias("hash"))
    texts = short.join(F.broadcast(chosen.select("language", "hash")), ["language", "hash"]).dropDuplicates(["language", "hash"])
    frequent = known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()
    found: dict[str, list[bytes]] = {row["language"]: [] for row in frequent}
    for row in texts.select("language", letters_only(F.col("text")).alias("text")).orderBy("language", "hash").collect():
        found[row["language"]].append(row["text"].encode())
    return LanguageModel(list(found), [b"".join(texts)[:DICTIONARY_BYTES] for texts in found.values()])


def compressors(model: LanguageModel) -> list:
    import zstandard

    bare = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    # A dictionary of less than eight bytes is no use and not accepted.
    return [zstandard.ZstdCompressor(compression_params=bare, **({"dict_data": zstandard.ZstdCompressionDict(
        text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if len(text) >= 8 else {})) for text in model.dictionaries]


def detect_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``language``, ``confidence`` (0 to 1) and ``is_clear``.

    The language is the one whose dictionary makes the whole text smallest, the more frequent one of equals.
    ``is_clear`` is false where the next one comes within ``NARROW``; reject these where a wrong language does harm.
    Texts that are null or have no letter, and all texts of a model without languages, are ``und`` with a confidence of
    0.  Existing columns of the three names are replaced.
    """
    docs = docs.drop("language", "confidence", "is_clear")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.when(F.col(text_column).rlike(r"\p{L}"), letters_only(F.col(text_column)))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    fields = [StructField("language", StringType()), StructField("confidence", DoubleType()), StructField("is_clear", BooleanType())]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, ways = shared.value.languages, compressors(shared.value)
        for batch in batches:
            out = []
            for text in batch["text"]:
                if not text.is_valid or not ways:
                    out.append((UNKNOWN, 0.0, False))
                    continue
                data = memoryview(text.as_buffer())
                pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(way.compress(piece)) for piece in pieces) for way in ways])
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                clear = not len(others) or others.min() - sizes[best] >= NARROW * others.min()
                out.append((languages[best], float(1 / np.exp(np.maximum(sizes[best] - sizes, -700.0)).sum()), bool(clear)))
            columns = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                                             ["row", "language", "confidence", "is_clear"])

    return rows.mapInArrow(detect, StructType([rows.schema["row"], *fields])).select("row.*", "language", "confidence", "is_clear")
