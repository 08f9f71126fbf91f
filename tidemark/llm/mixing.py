"""Interleave the sources of a corpus so that every stretch of it holds them by their target weights.

Rows are grouped into blocks of one source.  Were blocks divisible, all sources would advance at once, each at the rate
of its weight.  A block is released when its source would begin it in this way and due when it would be done, and each
slot of the schedule goes to the released block with the earliest deadline (Pfair scheduling).  So at any point a source
is less than one block away from its share, however long the corpus is.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
#: Targets are whole numbers of such parts of a block, so that releases and deadlines are exact.
PARTS = 1 << 20
#: Each source is numbered in so many buckets at once.
BUCKETS = 2048


def targets(blocks: list[int], weights: list[float]) -> list[list[tuple[int, int, int, int]]]:
    """For each source its spans of constant rate: (start, length, parts before, parts in the span), all in parts.

    Until a source runs out the mix keeps its weights; then the others go on by theirs.  Sources without a weight
    follow when all others are used up, in proportion to their sizes.
    """
    left, start = [n * PARTS for n in blocks], 0
    spans: list[list[tuple[int, int, int, int]]] = [[] for _ in blocks]
    while any(left):
        weighted = [k for k, n in enumerate(left) if n and weights[k] > 0]
        rate = {k: weights[k] for k in weighted} or {k: n for k, n in enumerate(left) if n}
        first_out = min(rate, key=lambda k: left[k] / rate[k])
        time = left[first_out] / rate[first_out]
        parts = {k: left[k] if k == first_out else min(left[k], round(rate[k] * time)) for k in rate}
        length = sum(parts.values())
        for k, n in parts.items():
            if n:
                spans[k].append((start, length, blocks[k] * PARTS - left[k], n))
                left[k] -= n
        start += length
    return spans


def windows(spans: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Release and deadline of each block of a source in turn."""
    done, release = 0, spans[0][0] // PARTS if spans else 0
    for start, length, before, parts in spans:
        while done + PARTS <= before + parts:
            done += PARTS
            end, unit = start * parts + (done - before) * length, parts * PARTS
            yield release, -(-end // unit)
            release = end // unit


def schedule(blocks: list[int], weights: list[float]) -> dict[str, array]:
    """``source``, ``block`` of the source, ``release`` and ``deadline`` of every slot."""
    turns = [enumerate(windows(spans)) for spans in targets(blocks, weights)]
    out = {name: array("q") for name in ("source", "block", "release", "deadline")}
    waiting: list[tuple[int, int, int, int]] = []
    ready: list[tuple[int, int, int, int]] = []

    def wait(source: int) -> None:
        for block, (release, deadline) in turns[source]:
            heapq.heappush(waiting, (release, deadline, source, block))
            return

    for source in range(len(blocks)):
        wait(source)
    for slot in range(sum(blocks)):
        while waiting and waiting[0][0] <= slot:
            release, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(ready)
        for name, value in zip(out, (source, block, release, deadline), strict=True):
            out[name].append(value)
        wait(source)
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_column: str = "source",
                id_column: str = "doc_id", text_column: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of ``docs`` with their place in the mix; sort by ``slot`` and ``place`` to read it.

    Added columns (replaced where they exist): ``block`` of the source, ``release``, ``deadline`` and ``slot``
    of the block in the schedule, and ``place``, a random number that orders the rows of a block.  Without
    ``weights`` a source weighs the square root of its row count, which lifts small sources.  Rows are neither
    dropped nor repeated.  A block holds ``block_rows`` rows drawn at random from its source, the last one what
    is left.  A null source counts as one source; null ids are dealt by their text.  An empty table stays empty.
    The driver works out one slot for each block of rows.
    """
    added = ("block", "release", "deadline", "slot", "place")
    docs = docs.drop(*added)
    spark = docs.sparkSession
    source = F.col(source_column)
    key = F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.xxhash64(id_column))
    keyed = docs.withColumn("_key", key).withColumn("_bucket", F.pmod("_key", F.lit(BUCKETS)))
    counts = keyed.groupBy(source.alias("_name"), "_bucket").agg(F.count("*").alias("_rows")).orderBy("_name", "_bucket").collect()
    sizes: list[tuple[str | None, int]] = []
    buckets = []
    for name, bucket, n in counts:
        if not sizes or name != sizes[-1][0]:
            sizes.append((name, 0))
        before = sizes[-1][1]
        buckets.append((name, bucket, len(sizes) - 1, before))
        sizes[-1] = (name, before + n)
    n_blocks = [-(-n // block_rows) for _, n in sizes]
    weight = [n**0.5 if weights is None else max(0.0, float(weights.get(name, 0))) for name, n in sizes]
    slots = schedule(n_blocks, weight)
    slots = spark.createDataFrame(pa.table({"_slot": pa.array(range(sum(n_blocks)), pa.int64()),
                                            **{f"_{name}": pa.array(values, pa.int64()) for name, values in slots.items()}}))
    kind = docs.schema[source_column].dataType.simpleString()
    begun = spark.createDataFrame(buckets, f"_name {kind}, _of bigint, _source bigint, _before bigint")

    # Rows with one id are told apart by their texts, so that a repeated task numbers them alike.
    in_bucket = Window.partitionBy(source, "_bucket").orderBy("_key", "_text_key")
    return (keyed.withColumn("_text_key", F.xxhash64(text_column))
            .withColumn("_number", F.row_number().over(in_bucket) - 1)
            .join(F.broadcast(begun), source.eqNullSafe(F.col("_name")) & (F.col("_bucket") == F.col("_of")))
            .withColumn("_block", F.floor((F.col("_before") + F.col("_number")) / block_rows))
            .join(F.broadcast(slots), ["_source", "_block"])
            .select(*(docs[c] for c in docs.columns), F.col("_block").alias("block"), F.col("_release").alias("release"),
                    F.col("_deadline").alias("deadline"), F.col("_slot").alias("slot"), F.xxhash64("_key", F.lit(1)).alias("place")))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows range-partitioned and sorted by their place in the mix."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
