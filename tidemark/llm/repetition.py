"""Quality rule for repetitive documents: how much of a text lies inside repeated n-grams and lines.

Every document is measured whole, in NumPy: rolling hashes of word windows of several lengths
are compared within the document, and each character counts once however many repeated windows
cover it.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import (BYTE_CODES, TextSlice, mixed, ngram_hashes, per_document, run_hashes,
                                      text_slices)

#: Largest share of a document's word characters inside repeated windows of so many words,
#: and of its lines and line characters that repeat an earlier line (the limits published for MassiveText).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20
SYMBOLS = "#*$%&|<>"
BASE_WINDOW = 3

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flag of every key that occurs twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _repeated_earlier(keys: np.ndarray) -> np.ndarray:
    """Flag of every key that also stands further up."""
    order = np.argsort(keys, kind="stable")
    flags = np.zeros(len(keys), dtype=bool)
    flags[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return flags


def _covered(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Flag of every word inside one of the windows that begin at ``starts``."""
    steps = np.zeros(n_words + 1, dtype=np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def measure(part: TextSlice, ngrams: tuple[int, ...]) -> dict[str, np.ndarray]:
    """The measures of each document of a slice."""
    starts, ends = part.words
    bounds = part.bounds(starts)
    salt = mixed(np.arange(1, len(part) + 1, dtype=np.uint64))
    characters = np.zeros(len(part.data) + 1, dtype=np.int64)
    np.cumsum(_STARTS_CHARACTER[part.data], out=characters[1:])
    word_chars = characters[ends] - characters[starts]
    out = {
        "n_words": np.diff(bounds),
        "word_chars": per_document(word_chars, bounds),
        "n_symbols": part.count(_IS_SYMBOL[part.data]),
    }

    breaks = np.flatnonzero(part.data == 10)
    line_starts = np.sort(np.concatenate([part.offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([part.offsets[1:], breaks]))
    line_doc = np.repeat(np.arange(len(part)), 1 + np.diff(np.searchsorted(breaks, part.offsets)))
    words_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    full = words_before[1] > words_before[0]
    line_starts, line_ends, line_doc = line_starts[full], line_ends[full], line_doc[full]
    repeats = _repeated_earlier(run_hashes(BYTE_CODES[part.data], line_starts, line_ends) ^ salt[line_doc])
    line_chars = characters[line_ends] - characters[line_starts]
    count = lambda weights: np.bincount(line_doc, weights, len(part)).astype(np.int64)
    out |= {"n_lines": count(np.ones(len(line_doc))), "n_dup_lines": count(repeats), "line_chars": count(line_chars),
            "dup_line_chars": count(line_chars * repeats)}

    hashes = part.word_hashes()
    doc = np.repeat(np.arange(len(part)), np.diff(bounds))
    for n in ngrams:
        at, windows = ngram_hashes(hashes, bounds, n)
        inside = _covered(len(hashes), at[_repeated(windows ^ salt[doc[at]])], n)
        if n == BASE_WINDOW:
            out["n_repeat_words"] = per_document(inside, bounds)
        out[f"dup_{n}gram_chars"] = per_document(word_chars * inside, bounds)
    return out


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        ngrams: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> DataFrame:
    """One row of counts per document row: words, symbols, lines, and characters inside repeats.

    Words are separated by ``[\\x20\\x09-\\x0D]``.  A null or empty text has all counts 0; repeated
    rows and null ids keep their rows; other columns are ignored.  ``n_repeat_words`` counts words in
    three-word windows found twice or more, ``dup_<n>gram_chars`` the characters of words inside
    repeated windows of n words, ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    ngrams = tuple(sorted({BASE_WINDOW, *ngrams}))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "line_chars", "dup_line_chars",
             "n_repeat_words", *(f"dup_{n}gram_chars" for n in ngrams)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = measure(part, ngrams)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), *(pa.array(found[x], pa.int64()) for x in names)],
                    ["id", *names])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(measured, f"id {kind}, " + ", ".join(f"{x} bigint" for x in names)).withColumnRenamed("id", id_column)


def with_verdict(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them in repeated three-word windows) and ``kept``.

    ``kept`` is false for those and for documents beyond a limit of repetition coverage.
    """
    over = [F.col(f"dup_{n}gram_chars") > limit * F.col("word_chars") for n, limit in NGRAM_LIMITS.items()]
    over += [F.col("n_dup_lines") > LINE_LIMIT * F.col("n_lines"),
             F.col("dup_line_chars") > LINE_CHARS_LIMIT * F.col("line_chars")]
    repetitive = over[0]
    for rule in over[1:]:
        repetitive = repetitive | rule
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("kept", ~(failed | repetitive))
