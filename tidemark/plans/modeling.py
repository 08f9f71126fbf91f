"""Model jobs: boosted trees and least squares, tuning over time folds, regimes,
batch scoring of forecast requests and what became of them, and the model leaderboard.

Served models are stored in the stage folder of their input tables (inside
``spark.checkpoint.dir``).  A later job or session on the same inputs loads them
from there and fits nothing again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import clean_ticker, next_weekday, parse_decimal, utc_date
from tidemark.operators import boosting, explain, tuning
from tidemark.operators import evaluation as ev
from tidemark.operators import forecasts as fc
from tidemark.operators import models as ml
from tidemark.operators import regimes as rg
from tidemark.operators import splits
from tidemark.operators.asof import asof_join_by
from tidemark.operators.features import FEATURE_COLUMNS
from tidemark.plans.context import MarketData
from tidemark.plans.forecasting import return_baselines, vol_baselines
from tidemark.sources.macro import MACRO_COLUMNS, SCORING_DEFAULTS

RETURN_FEATURES = FEATURE_COLUMNS + ["return_ma_20"]
SERVED_VOL_FEATURES = ml.without_volatility_history(FEATURE_COLUMNS)

# Scenario text columns of a forecast request and the model input each fills.
SCENARIO_FIELDS = [
    ("fed_funds_rate", "fed_funds_rate"),
    ("cpi", "cpi"),
    ("unemployment_rate", "unemployment_rate"),
    ("gdp", "gdp"),
    ("yield_curve", "yield_curve_10y_2y"),
    ("vix", "vix"),
]

# The 30 model-input columns in the order the served models expect them.
MODEL_INPUT_COLUMNS = [
    "ticker", "open", "high", "low", "close", "volume", "return_pct", "price_range", "price_range_pct",
    "realized_vol_10d", "realized_vol_20d", "ma_20", "ma_50", "ma_200", "volume_ma_20", "volume_ratio",
    "momentum_5d", *MACRO_COLUMNS, "return_pct_lag_1", "return_pct_lag_2", "return_pct_lag_3",
    "momentum_ratio_s_m", "momentum_ratio_m_l", "volatility_ratio", "price_zscore",
]


def _memo(md: MarketData, key: str, build):
    cache = md.__dict__.setdefault("_memo", {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def _vol_rows(md: MarketData, split: str) -> DataFrame:
    return md.training_split.filter(F.col("pooled_split") == split)


def _ret_rows(md: MarketData, split: str) -> DataFrame:
    return md.return_split.filter(F.col("pooled_split") == split)


def _stored_model(md: MarketData, name: str, fit: Callable[[], boosting.BoostedModel]) -> boosting.BoostedModel:
    """The stored model of this name; it is fitted and stored first where no session has done so."""
    def load() -> boosting.BoostedModel:
        if md.stage_dir is None:
            return fit()
        path = os.path.join(md.stage_dir, "models", name)
        if not md.is_written(path):
            fit().save(md.spark, path)
        return boosting.BoostedModel.load(md.spark, path)

    return _memo(md, name, load)


def linear_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares next-day return model on scaled features and ticker indicators."""
    md = MarketData.shared(spark, data_dir)
    return ml.fit_linear("linear", _ret_rows(md, "train"), RETURN_FEATURES, "target_return_next").predict(_ret_rows(md, "test"))


def _default_vol(md: MarketData) -> boosting.BoostedModel:
    return _memo(md, "gbt", lambda: boosting.fit_boosted("gbt", _vol_rows(md, "train"), FEATURE_COLUMNS, "target_vol_next", boosting.DEFAULTS))


def _default_return(md: MarketData) -> boosting.BoostedModel:
    return _memo(md, "gbt_default", lambda: boosting.fit_boosted(
        "gbt_default", _ret_rows(md, "train"), RETURN_FEATURES, "target_return_next", boosting.DEFAULTS))


def vol_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for next-day volatility on all training features with the default settings."""
    md = MarketData.shared(spark, data_dir)
    return _default_vol(md).predict(_vol_rows(md, "test"))


def vol_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """12 tree settings of the served volatility model over five time folds, by R-squared."""
    md = MarketData.shared(spark, data_dir)
    train = _vol_rows(md, "train")
    return md._stage("vol_grid", lambda: tuning.grid_search(
        train, splits.time_folds(train), tuning.VOL_GRID, SERVED_VOL_FEATURES, "target_vol_next", "r2", mean_start=True))


def return_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """32 tree settings of the return model over five time folds, by RMSE."""
    md = MarketData.shared(spark, data_dir)
    train = _ret_rows(md, "train")
    return md._stage("return_grid", lambda: tuning.grid_search(
        train, splits.time_folds(train), tuning.RETURN_GRID, RETURN_FEATURES, "target_return_next", "rmse"))


def _best(results: DataFrame, grid: list[dict]) -> dict:
    """Settings of the best candidate, or the first ones where none could be scored."""
    row = results.where("best").select("candidate").first()
    return grid[row["candidate"] - 1 if row else 0]


def _served_vol(md: MarketData) -> boosting.BoostedModel:
    return _stored_model(md, "gbt_no_vol", lambda: boosting.fit_boosted(
        "gbt_no_vol", _vol_rows(md, "train"), SERVED_VOL_FEATURES, "target_vol_next",
        _best(vol_grid_search(md.spark, md.data_dir), tuning.VOL_GRID), mean_start=True))


def _tuned_return(md: MarketData) -> boosting.BoostedModel:
    return _stored_model(md, "gbt_tuned", lambda: boosting.fit_boosted(
        "gbt_tuned", _ret_rows(md, "train"), RETURN_FEATURES, "target_return_next",
        _best(return_grid_search(md.spark, md.data_dir), tuning.RETURN_GRID)))


def served_vol_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned, stored volatility model without volatility-history features, scored on the test rows."""
    md = MarketData.shared(spark, data_dir)
    return _served_vol(md).predict(_vol_rows(md, "test"))


def return_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default and tuned boosted trees for the next-day return; the tuned one is stored."""
    md = MarketData.shared(spark, data_dir)
    test = _ret_rows(md, "test")
    return _default_return(md).predict(test).unionByName(_tuned_return(md).predict(test))


def random_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search of ten volatility settings validated on the last time fold; the best is refitted and stored."""
    md = MarketData.shared(spark, data_dir)
    train = _vol_rows(md, "train")
    trials = md._stage("random_search", lambda: tuning.random_search(
        train, splits.time_folds(train), tuning.VOL_GRID, SERVED_VOL_FEATURES, "target_vol_next"))
    _stored_model(md, "gbt_random_search", lambda: boosting.fit_boosted(
        "gbt_random_search", train, SERVED_VOL_FEATURES, "target_vol_next", _best(trials, tuning.VOL_GRID), mean_start=True))
    return trials


def _regimes(md: MarketData) -> dict:
    def build():
        table = md._stage("models/regimes", lambda: rg.params_table(md.spark, *rg.fit_regimes(md.training)))
        return {"table": table, "params": rg.params_from_table(table)}

    return _memo(md, "regimes", build)


def regime_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-state Gaussian HMM over (return, 10-day volatility) fitted by distributed EM."""
    return _regimes(MarketData.shared(spark, data_dir))["table"]


def regime_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely regime path of each ticker's history under the fitted model."""
    md = MarketData.shared(spark, data_dir)
    return rg.decode_regimes(md.training, _regimes(md)["params"]).select("ticker", "bar_date", "state")


def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and volatility per decoded regime, High and Low named by mean volatility."""
    md = MarketData.shared(spark, data_dir)
    return rg.regime_profile(rg.decode_regimes(md.training, _regimes(md)["params"]))


def regime_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the stored volatility and return models, each as it stands and fitted again with the market regime.

    The regimes come from a model of the task's training rows, and each row has the regime that was known on its day.
    """
    md = MarketData.shared(spark, data_dir)
    tasks = [("volatility", _vol_rows, _served_vol, vol_grid_search, tuning.VOL_GRID, True),
             ("return", _ret_rows, _tuned_return, return_grid_search, tuning.RETURN_GRID, False)]
    scored = None
    for task, rows, served, search, grid, mean_start in tasks:
        plain, train = served(md), rows(md, "train")
        params = md._stage(f"models/{task}_regimes", lambda train=train: rg.params_table(spark, *rg.fit_regimes(train)))
        regimes = md._stage(f"{task}_regimes", lambda params=params: rg.known_regimes(md.training, rg.params_from_table(params)))
        name = f"{plain.name}_with_regime"
        richer = _stored_model(md, name, lambda: boosting.fit_boosted(
            name, train.join(regimes, ["ticker", "bar_date"], "left"), [*plain.features, "regime"], plain.target,
            _best(search(spark, data_dir), grid), mean_start=mean_start))
        test = rows(md, "test")
        both = plain.predict(test).withColumn("model", F.lit("plain")).unionByName(
            richer.predict(test.join(regimes, ["ticker", "bar_date"], "left")).withColumn("model", F.lit("with regime")))
        both = both.withColumn("task", F.lit(task))
        scored = both if scored is None else scored.unionByName(both)
    board = ev.leaderboard(scored, "plain", task_col="task", change=False)
    return board.select("task", (F.col("model") != "plain").alias("with_regime"), "n", "rmse", "r2", "dm_p", "winner")


def prediction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-column model input of every forecast request: latest serving features plus scenario macro values."""
    md = MarketData.shared(spark, data_dir)
    req = md.raw("prediction_requests").select(
        "request_id",
        clean_ticker("ticker_text").alias("ticker"),
        utc_date("requested_at").alias("_asof"),
        *[F.coalesce(parse_decimal(src), F.lit(SCORING_DEFAULTS[dst])).alias(f"_m_{dst}") for src, dst in SCENARIO_FIELDS],
    )
    feats = md.serving.drop(*[c for c in MACRO_COLUMNS if c in md.serving.columns])
    # Requests collapse to distinct (ticker, as-of date) keys first, so a ticker asked for in a
    # large share of requests adds at most one key per day; the as-of join then runs per ticker
    # over bounded series, and requests and features come back through equi-joins.
    keys = req.select("ticker", "_asof").distinct()
    chosen = asof_join_by(keys, feats.select("ticker", F.col("bar_date").alias("_fdate")), "ticker", "_asof", "_fdate", ["_fdate"])
    picked = (
        req.join(chosen.filter(F.col("_fdate").isNotNull()), ["ticker", "_asof"])
        .withColumnRenamed("_fdate", "bar_date")
        .join(feats, ["ticker", "bar_date"])
    )
    for _, dst in SCENARIO_FIELDS:
        picked = picked.withColumn(dst, F.col(f"_m_{dst}"))
    return picked.select("request_id", "bar_date", *MODEL_INPUT_COLUMNS)


def _forecast_requests(md: MarketData) -> DataFrame:
    inputs = prediction_inputs(md.spark, md.data_dir).select("request_id", "ticker", "bar_date", *MACRO_COLUMNS)
    # Models were trained on other formulas than those of the serving features, so they get their inputs by the former.
    rows = inputs.join(md.scoring, ["ticker", "bar_date"], "left")
    vol, ret = _served_vol(md), _tuned_return(md)
    scored = vol.score(rows).withColumnRenamed("prediction", "_vol")
    scored = ret.score(scored).withColumnRenamed("prediction", "_return")
    states = rg.decode_regimes(md.metrics, _regimes(md)["params"]).select("ticker", "bar_date", F.col("state").cast("int").alias("regime_state"))
    volatility, change = fc.scale_return("_vol"), fc.scale_return("_return")
    return scored.join(states, ["ticker", "bar_date"], "left").select(
        "request_id",
        "ticker",
        "bar_date",
        next_weekday("bar_date").alias("forecast_date"),
        "regime_state",
        F.when(F.col("regime_state") == 1, F.lit("Bullish")).otherwise(F.lit("Bearish")).alias("regime_label"),
        volatility.alias("predicted_volatility"),
        change.alias("predicted_return"),
        (F.col("close") * (1 + change)).alias("predicted_price"),
        F.when(change > 0, F.lit("Up")).otherwise(F.lit("Down/Flat")).alias("direction"),
        ((F.abs(volatility) < 0.1) & (F.abs(change) < 0.1)).alias("plausible"),
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast request with the stored regime, volatility and return models, and keep the forecasts as a table."""
    md = MarketData.shared(spark, data_dir)
    return md._stage("forecasts", lambda: _forecast_requests(md))


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every kept forecast with the ticker's next bar, whenever it came: price, volatility and direction."""
    md = MarketData.shared(spark, data_dir)
    return fc.with_outcomes(next_day_forecast(spark, data_dir), md.metrics)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and return models scored against their naive baselines, with winners by R-squared."""
    md = MarketData.shared(spark, data_dir)
    vol_test = _vol_rows(md, "test")
    vol = vol_baselines(md).unionByName(_default_vol(md).predict(vol_test)).unionByName(_served_vol(md).predict(vol_test))
    ret = return_baselines(md).unionByName(linear_return_model(spark, data_dir)).unionByName(return_boosted_trees(spark, data_dir))
    pred = vol.withColumn("task", F.lit("volatility")).unionByName(ret.withColumn("task", F.lit("return")))
    board = ev.leaderboard(pred, "naive", task_col="task", change=False)
    return board.select("task", "model", F.col("n").cast("bigint").alias("n"), "rmse", "mae", "r2", "dm_p", "winner")


def shapley_explanations(spark: SparkSession, data_dir: str, permutations: int = 8) -> DataFrame:
    """Per-row, per-feature Shapley values of the stored volatility model on the test rows, with importance."""
    md = MarketData.shared(spark, data_dir)
    shap = explain.shapley_values(_served_vol(md), _vol_rows(md, "test"), permutations)
    return shap.join(explain.importance(shap), "feature").select(
        "ticker", "bar_date", "feature", "shap_value", "importance", "importance_rank"
    )
