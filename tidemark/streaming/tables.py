"""Parquet tables that streaming micro-batches extend or update, without rewriting what a batch does not touch.

Each batch writes one part, ``epoch=<id>``, which counts once its write is complete.  A replayed batch finds its part
complete and changes nothing, and a crash within a write leaves the earlier parts readable.

* An appended table is all of its parts together.
* An updated table is cut into buckets.  A batch rewrites the buckets that its rows fall into; a small index, written
  after them, tells which part holds the current version of each bucket.

A table belongs to one stream checkpoint, whose batch ids it follows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

INDEX_DDL = "bucket bigint, epoch bigint"


def _parts(spark: SparkSession, root: str) -> list[int]:
    """Epochs of all parts below ``root``, complete or not, newest first."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted((int(name.split("=", 1)[1]) for name in names if name.startswith("epoch=")), reverse=True)


def _part(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={epoch}")


def is_complete(spark: SparkSession, root: str, epoch: int) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(_part(root, epoch), "_SUCCESS"))
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def append_part(rows: DataFrame, root: str, epoch: int) -> None:
    """Add a batch's rows to the table, once."""
    if not is_complete(rows.sparkSession, root, epoch):
        rows.write.mode("overwrite").parquet(_part(root, epoch))


def read_appended(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """All rows appended so far."""
    paths = [_part(root, epoch) for epoch in _parts(spark, root) if is_complete(spark, root, epoch)]
    return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)


def _bucket_epochs(spark: SparkSession, root: str) -> dict[int, int]:
    """The epoch that holds each bucket's current version: one number a bucket."""
    index = os.path.join(root, "index")
    newest = next((epoch for epoch in _parts(spark, index) if is_complete(spark, index, epoch)), None)
    return {} if newest is None else {r["bucket"]: r["epoch"] for r in spark.read.schema(INDEX_DDL).parquet(_part(index, newest)).collect()}


def _read_buckets(spark: SparkSession, root: str, ddl: str, epochs: dict[int, int]) -> DataFrame:
    paths = [os.path.join(_part(os.path.join(root, "data"), epoch), f"_bucket_={bucket}") for bucket, epoch in sorted(epochs.items())]
    return spark.read.schema(ddl).parquet(*paths) if paths else spark.createDataFrame([], ddl)


def update_buckets(rows: DataFrame, root: str, epoch: int, ddl: str, bucket: Column,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge a batch into the buckets that it touches, once; ``merge`` takes their stored rows and the new ones.

    ``bucket`` is a whole number that depends on the key only.
    """
    spark = rows.sparkSession
    if is_complete(spark, os.path.join(root, "index"), epoch):
        return
    epochs = _bucket_epochs(spark, root)
    touched = [row[0] for row in rows.select(bucket.cast("bigint")).distinct().collect()]
    stored = _read_buckets(spark, root, ddl, {b: epochs[b] for b in touched if b in epochs})
    merged = merge(stored, rows).withColumn("_bucket_", bucket.cast("bigint"))
    merged.repartition("_bucket_").write.mode("overwrite").partitionBy("_bucket_").parquet(_part(os.path.join(root, "data"), epoch))
    index = sorted({**epochs, **dict.fromkeys(touched, epoch)}.items())
    spark.createDataFrame(index, INDEX_DDL).coalesce(1).write.mode("overwrite").parquet(_part(os.path.join(root, "index"), epoch))


def read_updated(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """The current version of every bucket."""
    return _read_buckets(spark, root, ddl, _bucket_epochs(spark, root))
