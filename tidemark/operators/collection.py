"""What the next collection run must ask the vendor for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_ticker
from tidemark.operators.asof import CALENDAR_BROADCAST_ROWS, broadcast_if_bounded

#: End of the trading session, in seconds after midnight UTC; a bar fetched earlier on its day is still forming.
SESSION_END = 21 * 3600


def price_refetch_plan(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Stretches of trading days for which a listed ticker has no final bar, one row each.

    A ticker is due from its first bar on, or on all trading days if it has none.  Trading days are numbered, so a stretch
    is a gap between the numbers of two final bars; days without a bar never become rows.
    """
    # One row a trading day, which also bounds the window.
    calendar = bars.select("bar_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("bar_date")))
    calendar = broadcast_if_bounded(calendar, CALENDAR_BROADCAST_ROWS)
    days = bars.select("bar_date").distinct().count()
    listed = universe.select(clean_ticker("ticker").alias("ticker")).distinct()
    closed_at = (F.unix_date("bar_date").cast("bigint") * 86_400 + SESSION_END) * 1_000_000
    seen = bars.join(listed, "ticker", "left_semi").join(calendar, "bar_date").select(
        "ticker", "day", F.coalesce(F.unix_micros("fetched_at") >= closed_at, F.lit(False)).alias("final"))
    # A final bar after the last trading day ends the last stretch of every ticker.
    rows = seen.unionByName(listed.select("ticker", F.lit(days + 1).alias("day"), F.lit(True).alias("final")))
    series = Window.partitionBy("ticker").orderBy("day")
    rows = rows.select("ticker", "day", "final", F.sum((~F.col("final")).cast("bigint")).over(series).alias("partial"),
                       F.min(F.when(F.col("day") <= days, F.col("day"))).over(Window.partitionBy("ticker")).alias("first"))
    before = F.coalesce(F.lag("day").over(series), F.coalesce("first", F.lit(1)) - 1)
    runs = rows.where("final").select("ticker", (before + 1).alias("from"), (F.col("day") - 1).alias("to"),
                                      (F.col("partial") - F.coalesce(F.lag("partial").over(series), F.lit(0))).alias("partial_days"))
    runs = runs.where(F.col("from") <= F.col("to"))
    return runs.join(calendar.select(F.col("day").alias("from"), F.col("bar_date").alias("first_day")), "from").join(
        calendar.select(F.col("day").alias("to"), F.col("bar_date").alias("last_day")), "to").select(
        "ticker", "first_day", "last_day", (F.col("to") - F.col("from") + 1 - F.col("partial_days")).alias("missing_days"), "partial_days")
