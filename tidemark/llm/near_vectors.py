"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are sorted by a first random projection and cut into blocks, which are compared only where their
windows on it meet.  Two vectors collide on a projection when each lies in the other's window there; pairs
with enough collisions and a high enough cosine are linked.  Both are computed for every pair of two blocks, so
collisions save no work there.  The needed number of collisions is worked out from the recall wanted.  A block comparison returns link counts and a spanning forest, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored

PROJECTIONS = 24
BLOCK_VECTORS = 1024
#: Half the width of a window and of the sorted first projection's, in distances of a pair at the threshold.
WINDOW, FIRST_WINDOW = 2.0, 5.5


def needed_collisions(recall: float, projections: int = PROJECTIONS) -> int:
    """Most collisions to ask for, so that a pair at the threshold still has them with the probability ``recall``."""
    p = erf(WINDOW / sqrt(2))
    tail = 0.0
    for n in range(projections, -1, -1):
        tail += comb(projections, n) * p**n * (1 - p) ** (projections - n)
        if tail >= recall:
            return n
    return 0


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(dimensions, PROJECTIONS + 1))


def _unit(raw: np.ndarray) -> np.ndarray:
    x = raw.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _forest(links: np.ndarray) -> np.ndarray:
    """The smallest row number connected with each row and column (columns count on after the rows)."""
    rows, columns = links.shape
    label = np.arange(rows + columns)
    while True:
        of_columns = np.minimum(label[rows:], np.where(links, label[:rows, None], rows + columns).min(axis=0))
        of_rows = np.minimum(label[:rows], np.where(links, of_columns, rows + columns).min(axis=1))
        new = np.concatenate([of_rows, of_columns])
        if (new == label).all():
            return label
        label = new


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``first``, where each vector lies on the first projection."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            first = _unit(_vectors(part["vector"])) @ _directions(size)[:, 0]
            yield part.append_column("first", pa.array(first))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by (label, size, first) into blocks of one label."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        label, size = (batch[x].to_numpy(zero_copy_only=False) for x in ("label_key", "size"))
        change = np.flatnonzero((label[1:] != label[:-1]) | (size[1:] != size[:-1])) + 1
        for start, end in zip([0, *change], [*change, batch.num_rows], strict=True):
            for at in range(start, end, BLOCK_VECTORS):
                part = batch.slice(at, min(BLOCK_VECTORS, end - at))
                first = part["first"].to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "label_key": [label[at]], "size": [size[at]], "low": [first.min()], "high": [first.max()],
                    "ids": [part["rep"].to_pylist()], "copies": [part["copies"].to_pylist()],
                    "vectors": [_vectors(part["vector"]).astype("<f8").tobytes()]})
                number += 1


def _compared(threshold: float, needed: int):
    distance = sqrt(2 - 2 * threshold)

    def compare(sides: pa.Table) -> pa.Table:
        """Link counts and forest edges of two blocks, or of one with itself."""
        rows = sides.sort_by("block").to_pylist()
        a, b = rows[0], rows[-1]
        x, y = (_unit(np.frombuffer(row["vectors"], dtype="<f8").reshape(-1, row["size"])) for row in (a, b))
        axes = _directions(a["size"])[:, 1:]
        collisions = np.zeros((len(x), len(y)), dtype=np.uint8)
        for u, v in zip((x @ axes).T, (y @ axes).T, strict=True):
            collisions += np.abs(u[:, None] - v) <= WINDOW * distance
        links = (collisions >= needed) & (x @ y.T >= threshold)
        same = len(rows) == 1
        if same:
            np.fill_diagonal(links, False)
        ids = np.array(a["ids"] + b["ids"])
        counts = np.concatenate([links @ np.array(b["copies"]), np.array(a["copies"]) @ links])
        found = np.concatenate([links.any(axis=1), links.any(axis=0) & (not same)])
        if found.any():
            # Within one block a row and the column of its number are the same vector.
            root = ids[_forest(links | np.eye(len(x), dtype=bool) if same else links)]
        else:
            root = ids
        return pa.table({"a": ids[found], "b": root[found], "n_links": counts[found].astype(np.int64)})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.99999, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each row its id, ``n_links`` (other rows of its label at a cosine of ``threshold`` or more) and ``component_id``.

    The component is the smallest id reachable by links.  Equal vectors are compared once for all.  Rows without
    a label, and vectors that are null, empty, zero or hold null or non-finite values, have no links and are their
    own component, as are all rows of an empty or link-free table.
    """
    vector, label = F.col(vector_column).cast("array<double>"), F.col(label_column)
    usable = (label.isNotNull() & F.col(id_column).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(label)).alias("label_key"),
                          vector.alias("vector"))
    distinct = stored(rows.where("label_key is not null").groupBy("label_key", "vector")
                      .agg(F.min("id").cast("bigint").alias("rep"), F.count("*").alias("copies")), "vectors")
    sized = distinct.withColumn("size", F.size("vector"))
    projected = sized.mapInArrow(_project, StructType([*sized.schema.fields, StructField("first", DoubleType())]))
    ordered = projected.repartitionByRange("label_key", "size", "first").sortWithinPartitions("label_key", "size", "first")
    blocks = stored(ordered.mapInArrow(_blocks, "block bigint, label_key bigint, size int, low double, high double, "
                                                "ids array<bigint>, copies array<bigint>, vectors binary"), "vector-blocks")

    reach = FIRST_WINDOW * sqrt(2 - 2 * threshold)
    spans = blocks.select("block", "label_key", "size", "low", "high")
    a, b = (spans.select("label_key", "size", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high"))) for side in "ab")
    meet = a.join(b, ["label_key", "size"]).where(
        (F.col("block_a") <= F.col("block_b")) & (F.col("low_a") <= F.col("high_b") + reach) & (F.col("low_b") <= F.col("high_a") + reach))
    # One group for each pair of blocks, so that a task holds two blocks at a time.
    sides = meet.select("block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    content = blocks.select("block", "size", "ids", "copies", "vectors")
    found = stored(sides.join(content, "block").groupBy("block_a", "block_b").applyInArrow(
        _compared(threshold, needed_collisions(recall)), "a bigint, b bigint, n_links bigint"), "vector-links")

    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n_links").alias("linked"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    known = distinct.join(links, "rep", "left").join(components, "rep", "left").select(
        "label_key", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    return rows.join(known, ["label_key", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", F.col("id").cast("bigint")).alias("component_id"))
