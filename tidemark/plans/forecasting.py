"""Baseline forecasts and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluation as ev
from tidemark.operators import forecasts as fc
from tidemark.operators.reports import latest_n
from tidemark.plans.context import MarketData
from tidemark.operators.volatility_models import volatility_model_forecasts


def _vol_test(md: MarketData) -> DataFrame:
    return md.training_split.filter(F.col("pooled_split") == "test")


def _ret_test(md: MarketData) -> DataFrame:
    return md.return_split.filter(F.col("pooled_split") == "test")


def vol_baselines(md: MarketData) -> DataFrame:
    return fc.naive_volatility(_vol_test(md)).unionByName(fc.ewma_volatility(md.training_split))


def return_baselines(md: MarketData) -> DataFrame:
    test = _ret_test(md)
    return fc.naive_return(test).unionByName(fc.mean_return(test))


def naive_vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive volatility forecasts on the pooled test rows."""
    return fc.naive_volatility(_vol_test(MarketData.shared(spark, data_dir)))


def ewma_vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """EWMA (0.94) volatility forecasts on the pooled test rows."""
    return fc.ewma_volatility(MarketData.shared(spark, data_dir).training_split)


def naive_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day return as the next return forecast."""
    return fc.naive_return(_ret_test(MarketData.shared(spark, data_dir)))


def mean_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean lagged return as the next return forecast."""
    return fc.mean_return(_ret_test(MarketData.shared(spark, data_dir)))


def baseline_forecast_finalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast from each ticker's latest serving row, finished into a dated price forecast."""
    latest = latest_n(MarketData.shared(spark, data_dir).serving, 1).select(
        "ticker", "bar_date", "close", F.col("return_pct").alias("raw_return")
    )
    return fc.finalize_forecast(latest)


def vol_baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the naive and EWMA volatility baselines with a DM test against naive."""
    board = ev.leaderboard(vol_baselines(MarketData.shared(spark, data_dir)), "naive")
    return board.select("model", F.col("n").cast("bigint").alias("n"), "rmse", "mae", "qlike", "r2",
                        "change_accuracy", "dm_stat", "dm_p", "winner")


def diebold_mariano_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """DM test of EWMA against naive volatility forecasts, absolute and squared loss."""
    md = MarketData.shared(spark, data_dir)
    return ev.diebold_mariano(fc.ewma_volatility(md.training_split), fc.naive_volatility(_vol_test(md)))


def forecast_errors_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker error measures of the volatility baselines."""
    e = ev.error_measures(vol_baselines(MarketData.shared(spark, data_dir)), ["model", "ticker"], change=False)
    return e.select("model", "ticker", F.col("n").cast("bigint").alias("n"), "rmse", "mae", "qlike", "r2")


def return_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled scores of the return baselines: errors, sign accuracy, rank IC and strategy Sharpe."""
    pred = ev.scored_rows(return_baselines(MarketData.shared(spark, data_dir)))
    s = ev.strategy_returns(pred)
    base = s.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("y_true") - F.col("y_pred"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mae"),
        F.avg(((F.col("y_true") > 0) == (F.col("y_pred") > 0)).cast("double")).alias("sign_accuracy"),
        ev.sharpe("s").alias("strategy_sharpe"),
    )
    ic = ev.pooled_rank_ic(pred, ["model"]).select("model", "ic")
    return base.join(ic, "model", "left").select("model", "n", "rmse", "mae", "sign_accuracy", "ic", "strategy_sharpe")


def direction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up versus Down/Flat classification report of the return baselines."""
    return ev.direction_report(return_baselines(MarketData.shared(spark, data_dir)))


def strategy_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat Sharpe ratio per ticker and return baseline."""
    out = ev.strategy_sharpe(return_baselines(MarketData.shared(spark, data_dir)))
    return out.select("model", "ticker", F.col("n").cast("bigint").alias("n"),
                      F.col("days_long").cast("bigint").alias("days_long"), "mean_return", "sharpe")


def rank_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of forecast and realised return per ticker and return baseline."""
    out = ev.group_rank_ic(return_baselines(MarketData.shared(spark, data_dir)), ["model", "ticker"])
    return out.select("model", "ticker", F.col("n").cast("bigint").alias("n"), "ic")


def garch_vol_forecast_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) volatility forecast of every test row, fitted on all rows before it, with the fitted parameters."""
    return volatility_model_forecasts(MarketData.shared(spark, data_dir).training_split, "garch", through_row=False)


def garch_vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) one-step volatility forecasts, refitted on an expanding window for each test row."""
    rows = MarketData.shared(spark, data_dir).training_split
    return volatility_model_forecasts(rows, "garch").select("model", "ticker", "bar_date", "y_true", "y_pred")


def egarch_vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """EGARCH(1,1,1) one-step volatility forecasts, refitted on an expanding window for each test row."""
    rows = MarketData.shared(spark, data_dir).training_split
    return volatility_model_forecasts(rows, "egarch").select("model", "ticker", "bar_date", "y_true", "y_pred")
