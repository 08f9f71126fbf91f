"""Remove lines that many documents share, by hashes of lines and without moving texts until the end.

The hashes are range-partitioned and sorted by document and position, so that one hot line spreads over
many tasks.  What comes back for each document is a compressed bitmap of its dropped lines, from which
its text is cut once.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, id_column: str, text_column: str, min_chars: int, long_words: int | None = None) -> DataFrame:
    """(id, text_key, pos, key, is_long) of every line of at least ``min_chars`` characters, blanks at the ends aside.

    A long line has more than ``long_words`` words; without that number none is long.
    """
    folded = F.translate(F.coalesce(text_column, F.lit("")), UPPER, LOWER)
    keys = F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))

    def is_long(line: Column) -> Column:
        if long_words is None:
            return F.lit(False)
        # So many words need one character each and one between them.
        return (F.length(line) > 2 * long_words) & (F.regexp_count(line, F.lit(WORD)) > long_words)

    keys = F.transform(keys, lambda line: F.when(
        F.length(line) >= min_chars, F.struct(F.xxhash64(line).alias("key"), is_long(line).alias("is_long"))))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.posexplode(keys).alias("pos", "line"))
    return rows.where("line is not null").select("id", "text_key", "pos", "line.key", "line.is_long")


def dropped_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = 10,
                  min_chars: int = 1, keep_first: bool = False, long_words: int | None = None) -> DataFrame:
    """For each document that loses lines: id, text_key, n_dropped and ``dropped``, a map from 64-line words to bits.

    A line goes when at least ``min_docs`` documents hold it; with ``keep_first`` it stays at its first place,
    in the order of ids.  Of lines with more than ``long_words`` words, two documents are enough.
    """
    lines = stored(line_keys(docs, id_column, text_column, min_chars, long_words), "line-keys")
    ranged = lines.repartitionByRange("key", "id", "text_key").sortWithinPartitions("key", "id", "text_key", "pos")
    in_document = ranged.groupBy("key", "id", "text_key").agg(F.min("pos").alias("pos"), F.first("is_long").alias("is_long"))
    measures = [F.count("*").alias("docs"), F.first("is_long").alias("is_long")]
    if keep_first:
        measures.append(F.min(F.struct("id", "text_key", "pos")).alias("first"))
    common = in_document.groupBy("key").agg(*measures).where(
        (F.col("docs") >= min_docs) | (F.col("is_long") & (F.col("docs") >= 2))).drop("is_long")
    hits = lines.drop("is_long").join(common, "key")
    if keep_first:
        hits = hits.where(~F.struct("id", "text_key", "pos").eqNullSafe(F.col("first")))
    # Rows that are equal in id and text lose the same lines, counted once.
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = hits.groupBy("id", "text_key", F.expr("pos div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("id", "text_key").agg(
        F.sum(F.bit_count("bits")).cast("bigint").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = 10,
                      min_chars: int = 1, keep_first: bool = False, long_words: int | None = None) -> DataFrame:
    """All rows and columns of ``docs``, the text without its common lines, with ``n_lines`` and ``n_dropped``.

    Lines are compared without regard to A-Z case and to blanks at their ends.  A null or empty text is one
    empty line, which stays, and null stays null.  Documents without an id count as one document for each
    text.  Existing ``n_lines`` and ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    dropped = dropped_lines(docs, id_column, text_column, min_docs, min_chars, keep_first, long_words).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("n_dropped").alias("_n"), F.col("dropped").alias("_dropped"))
    lines = _lines(F.col(text_column))

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.element_at("_dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(bits, (i % 64).cast("int")) == 0

    kept = F.when(F.col("_n").isNull(), F.col(text_column)).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    joined = docs.join(dropped, docs[id_column].eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_key")), "left")
    return joined.select(*(kept.alias(c) if c == text_column else docs[c] for c in docs.columns),
                         F.size(lines).cast("bigint").alias("n_lines"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_dropped"))
