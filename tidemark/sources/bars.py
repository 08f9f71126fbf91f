"""Validation and de-duplication of landed vendor bar replies.

A reply (``fetch_id``) carries one ticker's bars for a range of days; replies
overlap heavily, so one (ticker, day) arrives many times.  The bars table keeps,
per (ticker, day), the valid row of the latest reply.

Scale notes: the choice is a single ``groupBy(ticker, bar_date)`` with
``max_by``.  The key is fine-grained (a day of one ticker), so the one ticker
that is looked up far more often than the rest does not create a hot task,
and map-side partial aggregation collapses repeated sends before the shuffle.
After it, a series holds at most one row per trading day, which bounds every
per-ticker window downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import clean_ticker

BAR_COLUMNS = [
    "ticker",
    "bar_date",
    "open",
    "high",
    "low",
    "close",
    "raw_close",
    "volume",
    "fetch_id",
    "fetched_at",
]

# Validation rules in the order they are checked; the first one broken names the rejection.
REJECTION_RULES = ["close_missing", "close_not_positive", "high_below_low", "volume_negative"]


def rejection_reason() -> Column:
    """Name of the first validation rule a landed bar row breaks, or null for a valid row."""
    close, high, low, volume = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    return (
        F.when(close.isNull(), F.lit("close_missing"))
        .when(close <= 0, F.lit("close_not_positive"))
        .when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low"))
        .when(volume.isNotNull() & (volume < 0), F.lit("volume_negative"))
    )


def rejected_bars(raw: DataFrame) -> DataFrame:
    """Every landed row that fails validation, with the first rule it breaks.

    Identical copies each give a row; the ticker is kept exactly as landed.
    """
    return (
        raw.select("fetch_id", "fetched_at", "ticker", "bar_date", rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def valid_bar_rows(raw: DataFrame) -> DataFrame:
    """Valid landed rows with a cleaned ticker, the adjusted close and the raw close."""
    return raw.filter(rejection_reason().isNull()).select(
        clean_ticker("ticker").alias("ticker"),
        "bar_date",
        "open",
        "high",
        "low",
        F.coalesce("adj_close", "close").alias("close"),
        F.col("close").alias("raw_close"),
        "volume",
        "fetch_id",
        "fetched_at",
    )


def latest_bars(rows: DataFrame) -> DataFrame:
    """Per (ticker, bar_date) the row of the latest reply (fetched_at, then fetch_id)."""
    payload = F.struct(*[c for c in BAR_COLUMNS if c not in ("ticker", "bar_date")])
    return (
        rows.groupBy("ticker", "bar_date")
        .agg(F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("b"))
        .select("ticker", "bar_date", "b.*")
        .select(*BAR_COLUMNS)
    )


def ingest_bars(raw: DataFrame) -> DataFrame:
    """One validated daily bar per (ticker, bar_date) from landed vendor replies.

    ``close`` is the split-adjusted close when the vendor sent one, else the
    close as sent; ``raw_close`` is always the close as sent.  A still-forming
    bar is kept when it is the latest version of its day.
    """
    return latest_bars(valid_bar_rows(raw))


def bars_from_wide(downloads: list[DataFrame], date_column: str = "date", separator: str = "|") -> DataFrame:
    """Bars (ticker, bar_date, open, high, low, close, volume) of wide vendor downloads.

    A download has a row per day and a text column per price field and ticker, named like ``close|ABC``; tickers may be
    spread over any number of downloads.  A day gives a bar where the close reads as a number; other fields that do not
    are null.  Other columns are ignored.  Each row is taken apart where it lies, without a shuffle.
    """
    fields = ["open", "high", "low", "close", "volume"]
    out = None
    for wide in downloads:
        tickers = dict.fromkeys(name.split(separator, 1)[1] for name in wide.columns if name.split(separator, 1)[0] == "close" and separator in name)

        def cell(field: str, ticker: str, wide: DataFrame = wide) -> Column:
            name = f"{field}{separator}{ticker}"
            return F.col("`" + name.replace("`", "``") + "`").cast("string") if name in wide.columns else F.lit(None).cast("string")

        if not tickers:
            continue
        cells = F.array(*(F.struct(F.lit(ticker).alias("ticker"), *(cell(field, ticker).alias(field) for field in fields)) for ticker in tickers))
        rows = wide.select(F.col(date_column).cast("date").alias("bar_date"), F.inline(cells))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no download has a column for the close of a ticker")
    prices = [F.col(field).try_cast("double").alias(field) for field in fields[:-1]]
    # Some vendors write whole numbers with a decimal point.
    volume = F.coalesce(F.col("volume").try_cast("bigint"), F.col("volume").try_cast("decimal(38,6)").try_cast("bigint")).alias("volume")
    return out.select("ticker", "bar_date", *prices, volume).where("close is not null and not isnan(close)")
