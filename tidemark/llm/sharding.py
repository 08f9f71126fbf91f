"""Global shuffle of a corpus into equal shards, in two passes over external storage.

The first pass scatters rows by a seeded hash into buckets that fit into memory; the second
shuffles each bucket by Fisher-Yates.  Buckets laid end to end form a random order of all rows,
which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
_ROW_BYTES = 64


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7, text_column: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in a shard).

    The order depends on the rows and the seed alone, not on how the table is partitioned.  Null texts
    and ids, repeated rows and rows of equal text are dealt like all others; an empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text_column)).alias("bytes")).first()
    n_rows = total["rows"]
    n_buckets = max(1, -(-((total["bytes"] or 0) + _ROW_BYTES * n_rows) // bucket_bytes))
    simple = [f.name for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    key = F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in simple))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    rows = rows.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    # One row for each bucket, so a 32-millionth of the corpus in size.
    starts = rows.groupBy("bucket").count().select(
        "bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("first"))

    def shuffled(bucket: pa.Table) -> pa.Table:
        key = bucket["key"].to_numpy()
        order = np.argsort(key, kind="stable")
        order = order[np.random.default_rng([seed, int(bucket["bucket"][0].as_py())]).permutation(len(order))]
        position = bucket["first"][0].as_py() + np.arange(len(order))
        shard = ((position + 1) * shards - 1) // n_rows
        return pa.table({"row": bucket["row"].take(pa.array(order)), "shard": pa.array(shard, pa.int32()),
                         "slot": pa.array(position - shard * n_rows // shards, pa.int64())})

    schema = f"row {rows.schema['row'].dataType.simpleString()}, shard int, slot bigint"
    out = rows.join(F.broadcast(starts), "bucket").groupBy("bucket").applyInArrow(shuffled, schema)
    return out.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order within each file; without rows the folder stays empty."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
