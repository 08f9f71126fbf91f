"""Rearrange documents for fill-in-the-middle training: the middle of a text moves to its end, behind markers.

A text is cut into units of a word with the white space before it.  Arrow's compute functions do all the work on whole
batches: units of all texts lie in one flat array beside their text's number, each gets its ordinal and from it a role
(prefix, middle or suffix), and the units of a role are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: A byte that UTF-8 never holds; it marks where a unit ends.
_END = b"\xff"
SLICE_BYTES = 1 << 22


def _joined(units: pa.Array, parents: pa.Array, wanted: pa.Array, n: int) -> pa.Array:
    """For each of ``n`` texts its wanted units in a row."""
    of_text = np.bincount(pc.filter(parents, wanted).to_numpy(), minlength=n)
    offsets = pa.array(np.concatenate([[0], np.cumsum(of_text)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, wanted)), b"").cast(pa.string())


def rearranged(text: pa.Array, cuts: tuple[pa.Array, pa.Array], form: pa.Array) -> dict[str, pa.Array]:
    """Units and their number, form, new text, and lengths of prefix and middle, of texts without nulls.

    ``cuts`` are two random numbers for each text; ``form`` is the wanted one.
    """
    size = len(text)
    marked = pc.replace_substring_regex(text.cast(pa.binary()), pattern=UNIT, replacement=rb"\1" + _END)
    lists = pc.split_pattern(marked, pattern=_END)
    # What follows the last mark is one empty unit more.
    n = pc.subtract(pc.list_value_length(lists).cast(pa.int64()), 1)
    places = pc.add(n, 1)
    first, second = (pc.subtract(cut, pc.multiply(pc.divide(cut, places), places)) for cut in cuts)
    start, end = pc.min_element_wise(first, second), pc.max_element_wise(first, second)

    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    begins = pa.array(np.concatenate([[0], np.cumsum(places.to_numpy())[:-1]]))
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(begins, parents))
    before, until = pc.less(ordinal, pc.take(start, parents)), pc.less(ordinal, pc.take(end, parents))
    prefix, middle, suffix = (_joined(units, parents, wanted, size)
                              for wanted in (before, pc.and_not(until, before), pc.invert(until)))

    marks = pc.match_substring_regex(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    form = pc.if_else(pc.or_(marks, pc.equal(n, 0)), "plain", form)
    plain = pc.equal(form, "plain")
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    nothing = pa.scalar(None, pa.int64())
    return {"n_units": n, "form": form, "fim_text": pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm)),
            "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
            "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64()))}


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``SLICE_BYTES`` of text each; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy())
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, end - at)
        at = end


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``fim_text``, its ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of these as ``<S>suffix<P>prefix<M>middle``
    (form spm), the others as ``<P>prefix<S>suffix<M>middle`` (psm).  The rest stay as they are (plain, without lengths),
    as do empty texts and those that hold a marker.  Seed and id alone decide, so repeated rows are treated alike; rows
    without an id share one decision.  A null text counts as an empty one.  Columns of the new names are replaced.
    """
    new = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("fim_text", StringType()),
           StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())]
    docs = docs.drop(*(field.name for field in new))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("bigint")

    form = F.when(number(2) % 100 >= percent, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_column, F.lit("")).alias("text"), number(0).alias("first"),
                       number(1).alias("second"), form.alias("form"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                found = rearranged(part["text"], (part["first"], part["second"]), part["form"])
                yield pa.RecordBatch.from_pydict({"row": part["row"], **found})

    return rows.mapInArrow(arrange, StructType([rows.schema["row"], *new])).select("row.*", *(field.name for field in new))


def restored(fim_text: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""
    pieces = F.split(fim_text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", fim_text).when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .otherwise(F.concat(pieces[2], pieces[3], pieces[1])))
