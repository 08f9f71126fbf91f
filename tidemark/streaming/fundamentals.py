"""Incremental fundamentals ingest: store a ticker once all three feeds have answered.

Usable replies stream in (any batching); a stateful step per ticker holds the
earliest-requested usable reply of each feed received so far and releases
the three chosen replies the moment the set is complete, after which the
ticker is closed for good.  Each micro-batch parses the released replies with
the batch parser and appends them as a part of its own; a replayed batch finds
its part and adds nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.sources import payloads as payload_src
from tidemark.sources.tables import VENDOR_PAYLOADS
from tidemark.session import ship_package
from tidemark.streaming.tables import append_part, read_appended

RELEASED_DDL = "ticker string, feed string, requested_at timestamp, payload_id bigint, payload string"
FUNDAMENTALS_DDL = (
    "ticker string, date date, reported_eps double, revenue double, net_income double, total_assets double, total_debt double"
)
_STATE_DDL = "chosen string, done boolean"


def _hold_until_complete(key, pdfs, state):
    chosen: dict[str, list] = {}
    done = False
    if state.exists:
        chosen = json.loads(state.get[0])
        done = bool(state.get[1])
    if done:
        for _ in pdfs:
            pass
        return
    for pdf in pdfs:
        for r in pdf.itertuples(index=False):
            cand = [int(r.requested_us), int(r.payload_id), r.payload]
            cur = chosen.get(r.feed)
            if cur is None or (cand[0], cand[1]) < (cur[0], cur[1]):
                chosen[r.feed] = cand
    if len(chosen) == len(payload_src.FUNDAMENTAL_FEEDS):
        state.update((json.dumps(chosen), True))
        yield pd.DataFrame(
            {
                "ticker": [key[0]] * 3,
                "feed": list(chosen),
                "requested_at": [pd.Timestamp(v[0], unit="us", tz="UTC") for v in chosen.values()],
                "payload_id": [v[1] for v in chosen.values()],
                "payload": [v[2] for v in chosen.values()],
            }
        )
    else:
        state.update((json.dumps(chosen), False))


def released_replies(payloads: DataFrame) -> DataFrame:
    usable = payload_src.usable_fundamental_rows(payloads).select(
        "ticker", "feed", F.unix_micros("requested_at").alias("requested_us"), "payload_id", "payload"
    )
    return usable.groupBy("ticker").applyInPandasWithState(
        _hold_until_complete, RELEASED_DDL, _STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )


def append_batch(batch: DataFrame, epoch: int, table: str) -> None:
    """Parse the released replies of tickers that are now complete and append their rows."""
    parsed = payload_src.usable_fundamental_rows(batch.withColumn("request", F.col("ticker")))
    append_part(payload_src.fundamentals_from_replies(parsed.select("ticker", "feed", "requested_at", "payload_id", "j")), table, epoch)


def run_fundamentals_ingest(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                            file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                            processing_time: str | None = None):
    """Start the ingest stream; ``processing_time`` None consumes what is available and stops."""
    ship_package(spark)
    reader = spark.readStream.schema(VENDOR_PAYLOADS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    released = released_replies(reader.parquet(source_dir))
    writer = released.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: append_batch(df, epoch, table)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def fundamentals_table(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, FUNDAMENTALS_DDL)
