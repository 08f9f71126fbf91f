"""Streams consume landed files in any order and batching and end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from tidemark.plans.context import MarketData
from tidemark.sources.tables import read_raw
from tidemark.streaming import bars as bar_streams
from tidemark.streaming import fundamentals as fund_stream
from tidemark.streaming import tables


def _split_files(spark, df, folder, parts, seed):
    # Rows are spread over several files written in shuffled order to mimic out-of-order arrival.
    shuffled = df.orderBy(__import__("pyspark.sql.functions", fromlist=["rand"]).rand(seed))
    for i, part in enumerate(shuffled.randomSplit([1.0] * parts, seed)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    return folder


def _as_set(df):
    return set(tuple(r) for r in df.collect())


def test_bar_upsert_and_snapshot_equal_batch(spark, small_dir, tmp_out):
    raw = read_raw(spark, small_dir, "price_bars")
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    staged = _split_files(spark, raw, os.path.join(tmp_out, "staged"), 4, 11)
    for i, name in enumerate(sorted(os.listdir(staged), reverse=True)):
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(landing, f"{i:02d}-{f}"))
    table, ck = os.path.join(tmp_out, "bars"), os.path.join(tmp_out, "ck")
    bar_streams.run_bar_upsert(spark, landing, table, os.path.join(tmp_out, "q"), ck, max_files_per_trigger=1).awaitTermination()
    # A restart over the same checkpoint finds nothing new and changes nothing.
    bar_streams.run_bar_upsert(spark, landing, table, os.path.join(tmp_out, "q"), ck, max_files_per_trigger=1).awaitTermination()
    md = MarketData(spark, small_dir, stage_root="")
    assert _as_set(bar_streams.bars_table(spark, table)) == _as_set(md.bars)
    assert sorted(bar_streams.rejected_table(spark, os.path.join(tmp_out, "q")).collect()) == sorted(md.rejected.collect())
    snap = os.path.join(tmp_out, "snap")
    bar_streams.run_market_snapshot(spark, landing, snap, os.path.join(tmp_out, "ck2"), max_files_per_trigger=1,
                                    processing_time=None).awaitTermination()
    from tidemark.operators.reports import market_snapshot

    got = {r["ticker"]: r for r in bar_streams.snapshot_table(spark, snap).collect()}
    want = {r["ticker"]: r for r in market_snapshot(md.bars).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k]["bar_date"] == want[k]["bar_date"] and abs(got[k]["price"] - want[k]["price"]) < 1e-12
        assert got[k]["volume"] == want[k]["volume"]


def test_fundamentals_stream_equals_batch(spark, small_dir, tmp_out):
    raw = read_raw(spark, small_dir, "vendor_payloads")
    landing = os.path.join(tmp_out, "landing")
    # Payloads arrive in request order, one file per slice of time.
    ordered = raw.orderBy("requested_at", "payload_id")
    n = ordered.count()
    from pyspark.sql import Window

    sliced = ordered.withColumn("_s", (F.row_number().over(Window.orderBy("requested_at", "payload_id")) * 3 / (n + 1)).cast("int"))
    for s in range(3):
        sliced.filter(F.col("_s") == s).drop("_s").coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"slice{s}"))
    table = os.path.join(tmp_out, "fund")
    fund_stream.run_fundamentals_ingest(spark, os.path.join(landing, "slice*"), table, os.path.join(tmp_out, "ck"),
                                        max_files_per_trigger=1).awaitTermination()
    md = MarketData(spark, small_dir, stage_root="")
    assert _as_set(fund_stream.fundamentals_table(spark, table)) == _as_set(md.fundamentals)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_out):
    ddl, bucket = "k bigint, v bigint", F.pmod("k", F.lit(4))

    def keep_greatest(stored, new):
        return stored.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))

    def batch(epoch, rows):
        tables.update_buckets(spark.createDataFrame(rows, ddl), tmp_out, epoch, ddl, bucket, keep_greatest)
        return dict(map(tuple, tables.read_updated(spark, tmp_out, ddl).collect()))

    assert batch(0, [(0, 5), (1, 5), (4, 1)]) == {0: 5, 1: 5, 4: 1}
    assert batch(1, [(4, 9), (0, 2)]) == {0: 5, 1: 5, 4: 9}
    assert [d for d in os.listdir(os.path.join(tmp_out, "data", "epoch=1")) if d.startswith("_bucket_")] == ["_bucket_=0"]
    # A batch that is replayed after it was stored changes nothing, whatever it holds; so does one without rows.
    assert batch(1, [(4, 99)]) == {0: 5, 1: 5, 4: 9}
    assert batch(2, []) == {0: 5, 1: 5, 4: 9}
    # A batch that stopped before its index was written leaves the table as it was, and runs again.
    os.makedirs(os.path.join(tmp_out, "data", "epoch=3", "_bucket_=1"))
    assert batch(3, [(1, 7), (3, 3)]) == {0: 5, 1: 7, 3: 3, 4: 9}
