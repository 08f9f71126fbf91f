"""Streaming bar upserts and a live market snapshot.

Both read landed bar replies as a file stream (any order, any batching) and
apply the same validity and choice rules as the batch ingest, so after the
whole input has been consumed they equal the batch results.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.sources import bars as bars_src
from tidemark.sources.tables import PRICE_BARS
from tidemark.session import ship_package
from tidemark.streaming.tables import append_part, read_appended, read_updated, update_buckets

BAR_SCHEMA_DDL = (
    "ticker string, bar_date date, open double, high double, low double, close double, raw_close double, "
    "volume bigint, fetch_id bigint, fetched_at timestamp"
)
REJECTED_DDL = "fetch_id bigint, fetched_at timestamp, ticker string, bar_date date, reason string"
#: Groups of tickers that a batch rewrites independently, in each year of bars.
TICKER_BUCKETS = 8


def bar_replies_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bar replies as a stream of Parquet files in ``source_dir``."""
    ship_package(spark)
    reader = spark.readStream.schema(PRICE_BARS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def upsert_batch(batch: DataFrame, epoch: int, table: str, quarantine: str) -> None:
    """Merge one micro-batch into the bars table by key; invalid rows go to quarantine.

    Per (ticker, bar_date) the latest valid row of the stored table and the
    batch stays (fetched_at, then fetch_id), so a late reply never overwrites a
    newer one.  Buckets hold some tickers' bars of one year: a nightly batch
    rewrites the current year only.
    """
    batch.persist()
    try:
        append_part(bars_src.rejected_bars(batch), quarantine, epoch)
        bucket = F.year("bar_date") * TICKER_BUCKETS + ticker_bucket()
        update_buckets(bars_src.latest_bars(bars_src.valid_bar_rows(batch)), table, epoch, BAR_SCHEMA_DDL, bucket,
                       lambda stored, new: bars_src.latest_bars(stored.unionByName(new)))
    finally:
        batch.unpersist()


def ticker_bucket() -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(TICKER_BUCKETS))


def run_bar_upsert(spark: SparkSession, source_dir: str, table: str, quarantine: str, checkpoint: str,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                   processing_time: str | None = None):
    """Start the upsert stream; ``processing_time`` None consumes what is available and stops."""
    stream = bar_replies_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: upsert_batch(df, epoch, table, quarantine)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def bars_table(spark: SparkSession, table: str) -> DataFrame:
    return read_updated(spark, table, BAR_SCHEMA_DDL)


def rejected_table(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every invalid row that the upsert stream has seen, with the first rule it breaks."""
    return read_appended(spark, quarantine, REJECTED_DDL)


SNAPSHOT_DDL = "ticker string, bar_date date, price double, change double, change_pct double, volume bigint"
_STATE_DDL = "bars string"


def _two_latest(rows: pd.DataFrame) -> pd.DataFrame:
    """The chosen rows of the two greatest bar dates."""
    newest = rows[rows["day"].isin(rows["day"].drop_duplicates().nlargest(2))]
    return newest.sort_values(["day", "fetched_us", "fetch_id"]).drop_duplicates("day", keep="last")


def _snapshot_state(key, pdfs, state):
    """Keep, per ticker, the chosen row of each of its two greatest bar dates seen so far."""
    held = pd.DataFrame(json.loads(state.get[0])) if state.exists else None
    for pdf in pdfs:
        new = _two_latest(pdf)
        held = new if held is None else _two_latest(pd.concat([held, new], ignore_index=True))
    top = [dict(zip(held.columns, row, strict=True)) for row in held.astype(object).where(held.notna(), None).itertuples(index=False)]
    state.update((json.dumps(top),))
    if len(top) == 2:
        prev, last = top
        change = last["close"] - prev["close"]
        yield pd.DataFrame(
            {
                "ticker": [key[0]],
                "bar_date": [dt.date(1970, 1, 1) + dt.timedelta(days=int(last["day"]))],
                "price": [last["close"]],
                "change": [change],
                "change_pct": [change / prev["close"] * 100],
                "volume": pd.array([None if last["volume"] is None else int(last["volume"])], dtype="Int64"),
            }
        )


def snapshot_updates(replies: DataFrame) -> DataFrame:
    """Stateful per-ticker snapshot: emits a ticker's row whenever its two latest dates change."""
    valid = bars_src.valid_bar_rows(replies).select(
        "ticker", F.unix_date("bar_date").alias("day"), "close", F.col("volume").cast("string").alias("volume"), "fetch_id",
        F.unix_micros("fetched_at").alias("fetched_us")
    )
    return valid.groupBy("ticker").applyInPandasWithState(
        _snapshot_state, SNAPSHOT_DDL, _STATE_DDL, "update", GroupStateTimeout.NoTimeout
    )


def run_market_snapshot(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                        processing_time: str | None = "5 minutes"):
    """Start the live snapshot; each micro-batch upserts the emitted rows by ticker."""
    updates = snapshot_updates(bar_replies_stream(spark, source_dir, file_glob, max_files_per_trigger))

    def merge(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            update_buckets(batch, table, epoch, SNAPSHOT_DDL, ticker_bucket(),
                           lambda stored, new: stored.join(new.select("ticker"), "ticker", "left_anti").unionByName(new))
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    return read_updated(spark, table, SNAPSHOT_DDL)


def stream_folder(spark: SparkSession, name: str) -> str:
    """A folder for a stream's table and checkpoint under the session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
    return os.path.join(root, "tidemark-streams", name)
