"""Exploratory statistics, splits and encodings over the model and training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendar_parts as calendar_columns
from tidemark.operators import reports as rep
from tidemark.operators import splits
from tidemark.operators import stats
from tidemark.operators.features import FEATURE_COLUMNS, MODEL_COLUMNS, TRAINING_COLUMNS
from tidemark.plans.context import MarketData
from tidemark.sources.macro import MACRO_COLUMNS

MODEL_NUMERIC = [c for c in MODEL_COLUMNS if c not in ("ticker", "bar_date")]
TRAINING_NUMERIC = [c for c in TRAINING_COLUMNS if c not in ("ticker", "bar_date")]


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled count, mean, std, min, exact quartiles and max of every numeric model-table column."""
    return stats.describe(MarketData.shared(spark, data_dir).model, MODEL_NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric training columns."""
    return stats.correlation_matrix(MarketData.shared(spark, data_dir).training, TRAINING_NUMERIC)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training column pairs with |r| > 0.9 in column order."""
    corr = stats.correlation_matrix(MarketData.shared(spark, data_dir).training, TRAINING_NUMERIC)
    return stats.correlated_pairs(corr, TRAINING_NUMERIC)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of daily returns per ticker."""
    return stats.return_histogram(MarketData.shared(spark, data_dir).metrics)


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of daily returns per ticker."""
    return stats.return_density(MarketData.shared(spark, data_dir).metrics)


def monthly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of returns per ticker and calendar month."""
    return stats.monthly_box_stats(MarketData.shared(spark, data_dir).model)


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 252) -> DataFrame:
    """Additive trend/seasonal/residual decomposition of each ticker's close."""
    return stats.seasonal_decompose(MarketData.shared(spark, data_dir).model, period)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of both targets per ticker, lags 0 to 40."""
    return stats.autocorrelation(MarketData.shared(spark, data_dir).model)


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yule-Walker partial autocorrelation of both targets per ticker."""
    return stats.partial_autocorrelation(stats.autocorrelation_with_size(MarketData.shared(spark, data_dir).model))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of both targets per ticker."""
    return stats.adf_test(MarketData.shared(spark, data_dir).model)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, quarter and Monday-based weekday of every model-table row."""
    model = MarketData.shared(spark, data_dir).model
    return model.select("ticker", "bar_date", *[c.cast("int").alias(n) for n, c in calendar_columns("bar_date").items()])


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle colour and RSI zone of every serving row."""
    return rep.indicator_signals(MarketData.shared(spark, data_dir).serving)


def macro_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One macro row per trading date recovered from the model table."""
    return rep.macro_from_panel(MarketData.shared(spark, data_dir).model, MACRO_COLUMNS)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and per-ticker chronological 80/20 split labels of the training features."""
    return MarketData.shared(spark, data_dir).training_split.select("ticker", "bar_date", "pooled_split", "ticker_split")


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over the pooled training rows."""
    train = MarketData.shared(spark, data_dir).training_split.filter(F.col("pooled_split") == "train")
    return splits.time_folds(train)


def robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature scaled by its training median and interquartile range."""
    rows = MarketData.shared(spark, data_dir).training_split
    st = splits.robust_stats(rows.filter(F.col("pooled_split") == "train"), FEATURE_COLUMNS)
    return splits.robust_scale_long(rows, st, FEATURE_COLUMNS)


def ticker_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker indicator index learned from the training rows."""
    rows = MarketData.shared(spark, data_dir).training_split
    return splits.ticker_one_hot(rows, rows.filter(F.col("pooled_split") == "train"))


def volatility_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-step feature sequences for the sequence volatility model."""
    return splits.sequences(splits.with_pooled_split(MarketData.shared(spark, data_dir).training_series))
