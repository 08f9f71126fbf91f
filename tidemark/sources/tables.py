"""Declared schemas of the raw landed tables and a reader that enforces them.

Every job reads its inputs through :func:`read_raw`, so a column that changes
type upstream fails loudly instead of being re-inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_BARS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

MACRO_OBSERVATIONS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("vintage_date", T.DateType()),
    ]
)

VENDOR_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("request", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

TICKER_UNIVERSE = T.StructType(
    [
        T.StructField("list_pos", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

VALUATION_MARKS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("mark_date", T.DateType()),
        T.StructField("pe_ratio", T.DoubleType()),
        T.StructField("debt_to_equity", T.DoubleType()),
        T.StructField("trend_score", T.IntegerType()),
    ]
)

PREDICTION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("ticker_text", T.StringType()),
        T.StructField("fed_funds_rate", T.StringType()),
        T.StructField("cpi", T.StringType()),
        T.StructField("unemployment_rate", T.StringType()),
        T.StructField("gdp", T.StringType()),
        T.StructField("yield_curve", T.StringType()),
        T.StructField("vix", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "macro_observations": MACRO_OBSERVATIONS,
    "vendor_payloads": VENDOR_PAYLOADS,
    "ticker_universe": TICKER_UNIVERSE,
    "valuation_marks": VALUATION_MARKS,
    "prediction_requests": PREDICTION_REQUESTS,
}

# Key columns of each raw table, as the contract audit checks them.
KEY_COLUMNS: dict[str, list[str]] = {
    "price_bars": ["ticker", "bar_date"],
    "macro_observations": ["series_id", "obs_date"],
    "vendor_payloads": ["payload_id"],
    "ticker_universe": ["list_pos"],
    "valuation_marks": ["ticker", "mark_date"],
    "prediction_requests": ["request_id"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
