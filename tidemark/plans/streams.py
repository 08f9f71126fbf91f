"""Streaming jobs run to completion over the landed tables of a data folder.

Each job consumes the folder's landed files with an ``availableNow`` trigger
(production runs use a processing-time trigger) and returns the table the
stream maintains.  Streams keep their state and tables under the session's
shared checkpoint folder, keyed by a fresh run folder per call.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import table_path
from tidemark.streaming import bars as bar_streams
from tidemark.streaming import fundamentals as fund_stream


def _run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(bar_streams.stream_folder(spark, name), uuid.uuid4().hex)


def _landed(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Folder and file pattern of a table: its part files, or the one file that it is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return {"source_dir": table_path(data_dir, name), "file_glob": "*.parquet"}
    return {"source_dir": data_dir, "file_glob": path.getName()}


def bar_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed bar replies into a versioned bars table as a stream; returns the final table."""
    run = _run_folder(spark, "bar_upsert")
    q = bar_streams.run_bar_upsert(
        spark, table=os.path.join(run, "table"), quarantine=os.path.join(run, "quarantine"),
        checkpoint=os.path.join(run, "checkpoint"), **_landed(spark, data_dir, "price_bars"))
    q.awaitTermination()
    return bar_streams.bars_table(spark, os.path.join(run, "table"))


def market_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live market snapshot maintained from streamed bar replies; returns the final snapshot."""
    run = _run_folder(spark, "snapshot")
    q = bar_streams.run_market_snapshot(
        spark, table=os.path.join(run, "table"), checkpoint=os.path.join(run, "checkpoint"), processing_time=None,
        **_landed(spark, data_dir, "price_bars"))
    q.awaitTermination()
    return bar_streams.snapshot_table(spark, os.path.join(run, "table"))


def fundamentals_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fundamentals appended ticker by ticker as payloads stream in; returns the final table."""
    run = _run_folder(spark, "fundamentals")
    q = fund_stream.run_fundamentals_ingest(
        spark, table=os.path.join(run, "table"), checkpoint=os.path.join(run, "checkpoint"),
        **_landed(spark, data_dir, "vendor_payloads"))
    q.awaitTermination()
    return fund_stream.fundamentals_table(spark, os.path.join(run, "table"))
