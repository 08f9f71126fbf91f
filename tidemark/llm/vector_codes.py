"""Compress vectors to one byte a part: integer product codes, learned by Lloyd's algorithm over all vectors.

Between two rounds many codebook entries stay where they are.  A part whose own entry did not move therefore keeps its
exact distance and is compared with the moved entries only; the other parts are compared with the whole codebook.  All
distances are whole numbers, so results do not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemark.llm.storage import discard, stored

#: Vectors compared with a codebook at once.
BLOCK_VECTORS = 4096


@dataclass
class VectorCodes:
    """``rows`` holds each vector's entries and squared distances by part, ``codebooks`` the entries by (part, entry, position)."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each row, the lower one of equals, and its squared distance."""
    entry, distance = np.empty(len(x), dtype=np.int64), np.empty(len(x), dtype=np.int64)
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Floating-point products are faster, and exact as long as no sum can reach 2**53.
    exact = 4 * largest**2 * x.shape[1] < 1 << 53
    for start in range(0, len(x), BLOCK_VECTORS):
        part = slice(start, start + BLOCK_VECTORS)
        if exact:
            rows, entries = x[part].astype(np.float64), book.astype(np.float64)
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ entries.T + (entries**2).sum(axis=1)
        else:
            squares = np.stack([((x[part] - row) ** 2).sum(axis=1) for row in book], axis=1)
        entry[part] = squares.argmin(axis=1)
        distance[part] = squares.min(axis=1)
    return entry, distance


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The result of ``nearest`` from that of the last round, where ``moved`` flags the entries that changed since."""
    entry, distance = entry.copy(), distance.copy()
    active = np.flatnonzero(moved)
    if not len(active):
        return entry, distance
    lost = moved[entry]
    entry[lost], distance[lost] = nearest(x[lost], book)
    kept = np.flatnonzero(~lost)
    other, apart = nearest(x[kept], book[active])
    other = active[other]
    closer = (apart < distance[kept]) | ((apart == distance[kept]) & (other < entry[kept]))
    entry[kept[closer]], distance[kept[closer]] = other[closer], apart[closer]
    return entry, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``rows`` with entry and distance of each part, from those of the last round unless ``moved`` is None."""
    parts, _, width = books.shape
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["components"], parts * width).reshape(-1, parts, width)
            if moved is None:
                found = [nearest(x[:, p], shared.value[p]) for p in range(parts)]
            else:
                entry, distance = _matrix(batch["entries"], parts), _matrix(batch["distances"], parts)
                found = [reassign(x[:, p], shared.value[p], moved[p], entry[:, p], distance[:, p]) for p in range(parts)]
            entry, distance = (np.stack(side, axis=1) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["components"], _lists(entry), _lists(distance)],
                                             ["row", "components", "entries", "distances"])

    new = [StructField(name, ArrayType(LongType())) for name in ("entries", "distances")]
    return rows.mapInArrow(assign, StructType([rows.schema["row"], rows.schema["components"], *new]))


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the floored mean of its parts."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            x = _matrix(batch["components"], parts * width).reshape(-1, width)
            at = (_matrix(batch["entries"], parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(at, kind="stable")
            used, first = np.unique(at[order], return_index=True)
            total[used, :width] += np.add.reduceat(x[order], first, axis=0)
            total[used, width] += np.diff(np.append(first, len(at)))
        used = np.flatnonzero(total[:, width])
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), _lists(total[used])], ["at", "sums"])

    sums = rows.select("components", "entries").mapInArrow(summed, "at bigint, sums array<bigint>")
    # One row for each entry, whatever the number of vectors.
    found = sums.groupBy("at").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1))).alias("sums")).collect()
    books = books.copy()
    for row in found:
        *total, n = row["sums"]
        books[divmod(row["at"], entries)] = [value // n for value in total]
    return books


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   id_column: str = "vec_id", vector_column: str = "embedding") -> VectorCodes:
    """Learn a codebook for each of ``parts`` equal parts of the vectors, and encode every vector.

    Components count as whole numbers, ``floor(scale * x)``.  Codebooks start from the vectors of the ``entries``
    smallest ids.  A round assigns each part to its nearest entry (the lower one of equals) and moves used entries to
    their floored mean; after ``rounds`` of them all parts are assigned once more.

    ``rows`` of the result has the columns of ``vectors`` but for the vector itself, with ``entries`` and ``distances``
    (squared) by part; columns of these names are replaced.  Vectors that are null or empty, hold null or non-finite
    components, cannot be cut into equal parts or are of another length than the one of the smallest id are left out.
    Repeated rows count as often as they occur; rows without an id come last.  Components too large for exact 64-bit
    distances stand for the largest that are not.  A table without usable vectors gives no rows and empty codebooks.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{name}`") for name in vectors.columns if name not in (vector_column, "entries", "distances")]
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.struct(*others).alias("row"), vector.alias("vector"))
    place = F.col("row")[id_column].asc_nulls_last()
    first = kept.orderBy(place, "vector").select(F.size("vector").alias("size")).first()
    size = first["size"] if first else parts
    limit = int((2**62 // (size // parts)) ** 0.5) // 2
    whole = kept.where(F.size("vector") == size).select("row", F.transform("vector", lambda x: F.least(
        F.greatest(F.floor(x * scale), F.lit(-limit)), F.lit(limit)).cast("bigint")).alias("components"))

    start = np.array([row["components"] for row in whole.orderBy(place, "components").limit(entries).select("components").collect()],
                     dtype=np.int64).reshape(-1, parts, size // parts)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    state = stored(_assigned(whole, books, None), "vector-codes")
    for _ in range(rounds if len(start) else 0):
        before, books = books, _means(state, books)
        last, state = state, stored(_assigned(state, books, (books != before).any(axis=2)), "vector-codes")
        discard(last)
    return VectorCodes(state.select("row.*", "entries", "distances"), books)
