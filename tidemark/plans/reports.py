"""Report jobs over the analysis table and the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import collection
from tidemark.operators import reports as rep
from tidemark.plans.context import MarketData
from tidemark.sources import macro as macro_src


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and earliest close, total return and mean volume per ticker."""
    return rep.performance_summary(MarketData.shared(spark, data_dir).analysis)


def volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of high volatility on above-average volume."""
    return rep.volatility_spikes(MarketData.shared(spark, data_dir).analysis)


def spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of spike days per ticker."""
    return rep.spike_counts(rep.volatility_spikes(MarketData.shared(spark, data_dir).analysis))


def style_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, Growth or Balanced per ticker from its latest valuation."""
    return rep.style_classes(MarketData.shared(spark, data_dir).analysis)


def vix_regime_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return per volatility-index regime and ticker."""
    return rep.vix_regime_returns(MarketData.shared(spark, data_dir).analysis)


def rate_regime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-adjusted return ranking of tickers within each funds-rate regime."""
    md = MarketData.shared(spark, data_dir)
    return rep.rate_regime_ranking(md._stage("regime_scores", lambda: rep.rate_regime_scores(md.analysis)))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price, change and volume of every series."""
    return rep.market_snapshot(MarketData.shared(spark, data_dir).bars)


def series_summary(spark: SparkSession, data_dir: str, lookback_days: int = 378) -> DataFrame:
    """Per-ticker analysis panel over the look-back."""
    md = MarketData.shared(spark, data_dir)
    return rep.series_summary(md.bars, md.serving, lookback_days)


def macro_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current macro inputs for scoring from index quotes and defaults."""
    return macro_src.macro_snapshot(MarketData.shared(spark, data_dir).bars)


def recent_bars(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The last ``n`` bars of every ticker."""
    return rep.recent_bars(MarketData.shared(spark, data_dir).bars, n)


def monthly_close_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per ticker, month and quarter."""
    return rep.period_close_means(MarketData.shared(spark, data_dir).model)


def seasonal_subseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-of-year and quarter-of-year sub-series of the period means."""
    return rep.seasonal_subseries(rep.period_close_means(MarketData.shared(spark, data_dir).model))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured tickers without bars and traded tickers that are not configured."""
    md = MarketData.shared(spark, data_dir)
    return rep.universe_coverage(md.raw("ticker_universe"), md.bars)


def pending_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next tickers to collect for fundamentals (budget 6) and profiles (budget 25)."""
    md = MarketData.shared(spark, data_dir)
    universe = md.raw("ticker_universe")
    return rep.pending_series(universe, md.fundamentals, "fundamentals", 6).unionByName(
        rep.pending_series(universe, md.profiles, "profiles", 25)
    )


def price_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price requests of the next collection run: stretches of trading days without a final bar of a listed ticker."""
    md = MarketData.shared(spark, data_dir)
    return collection.price_refetch_plan(md.raw("ticker_universe"), md.bars)


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company profile of every forecast request's ticker."""
    md = MarketData.shared(spark, data_dir)
    return rep.profile_lookup(md.raw("prediction_requests"), md.profiles)
