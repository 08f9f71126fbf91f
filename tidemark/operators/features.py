"""Feature tables: training metrics, the model table, training and serving features,
and the percent-scale analysis table the SQL reports read.

All windows share one specification per table (partition by ticker, order by
date), so Spark plans a single shuffle and sort for all of a table's window
columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import clip, div0
from tidemark.operators.asof import CALENDAR_BROADCAST_ROWS, asof_join_by, asof_join_calendar, broadcast_if_bounded
from tidemark.operators.windows import pct_change, rolling_mean, rolling_std, series_window, with_long_means
from tidemark.sources.macro import MACRO_COLUMNS

SQRT_252 = math.sqrt(252.0)
EPSILON = 1e-6

BAR_FIELDS = ["ticker", "bar_date", "open", "high", "low", "close", "volume"]

METRIC_COLUMNS = BAR_FIELDS + [
    "return_pct",
    "price_range",
    "price_range_pct",
    "realized_vol_10d",
    "realized_vol_20d",
    "ma_20",
    "ma_50",
    "ma_200",
    "volume_ma_20",
    "volume_ratio",
    "momentum_5d",
    "target_return_next",
    "target_vol_next",
]

MODEL_COLUMNS = METRIC_COLUMNS + MACRO_COLUMNS

TRAINING_EXTRA = [
    "return_pct_lag_1",
    "return_pct_lag_2",
    "return_pct_lag_3",
    "momentum_ratio_s_m",
    "momentum_ratio_m_l",
    "volatility_ratio",
    "price_zscore",
]
TRAINING_COLUMNS = MODEL_COLUMNS + TRAINING_EXTRA
TARGETS = ["target_return_next", "target_vol_next"]
# Training features that follow from the others of the same row.
ROW_COLUMNS = ["price_range", "price_range_pct", "volume_ratio", *TRAINING_EXTRA[3:]]
# Numeric model features: every training column except the keys and the two targets.
FEATURE_COLUMNS = [c for c in TRAINING_COLUMNS if c not in ("ticker", "bar_date") and c not in TARGETS]

SERVING_COLUMNS = BAR_FIELDS + [
    "return_pct",
    "log_return",
    "realized_vol_10d",
    "realized_vol_20d",
    "rolling_std_20",
    "ma_20",
    "ma_50",
    "ma_200",
    "ma20",
    "ma50",
    "ma200",
    "volume_ma_20",
    "price_range",
    "price_range_pct",
    "volume_ratio",
    "momentum_5d",
    "momentum_20d",
    "momentum_60d",
    "momentum_ratio_s_m",
    "momentum_ratio_m_l",
    "volatility_ratio",
    "return_pct_lag_1",
    "return_pct_lag_2",
    "return_pct_lag_3",
    "price_zscore",
    "rsi",
]

ANALYSIS_COLUMNS = [
    "date",
    "ticker",
    "close",
    "volume",
    "return_pct",
    "realized_vol_20d",
    "eps",
    "pe_ratio",
    "debt_to_equity",
    "revenue",
    "fed_funds_rate",
    "cpi",
    "vix",
    "google_trends",
    "target_price",
    "target_vol",
]


def price_metrics(bars: DataFrame) -> DataFrame:
    """Thirteen training metrics per ticker and day, fractions not percent.

    Returns, range, rolling volatility (10 rows given 5 returns, 20 given 10),
    moving averages (20/50/200 rows given half the window), volume mean and
    ratio, 5-row momentum, and the next bar's return and 10-row volatility as
    targets.  One row per bar; nothing is dropped.
    """
    w = series_window()
    means = {
        "ma_20": ("close", 20, 10),
        "ma_50": ("close", 50, 25),
        "ma_200": ("close", 200, 100),
        "volume_ma_20": ("volume", 20, 10),
    }
    base = with_long_means(bars.select(*BAR_FIELDS), means, w).withColumns(
        {
            "return_pct": pct_change("close", w),
            "price_range": F.col("high") - F.col("low"),
            "momentum_5d": pct_change("close", w, 5),
        }
    )
    with_vol = base.withColumns(
        {
            "price_range_pct": F.try_divide(F.col("price_range"), F.col("close")),
            "realized_vol_10d": rolling_std("return_pct", w, 10, 5),
            "realized_vol_20d": rolling_std("return_pct", w, 20, 10),
            "volume_ratio": F.try_divide(F.col("volume"), F.col("volume_ma_20")),
        }
    )
    targets = with_vol.withColumns(
        {
            "target_return_next": F.lead("return_pct").over(w),
            "target_vol_next": F.lead("realized_vol_10d").over(w),
        }
    )
    return targets.select(*METRIC_COLUMNS)


def model_table(metrics: DataFrame, macro_daily: DataFrame) -> DataFrame:
    """Metrics joined to the macro values in force on each bar's day, complete rows only.

    Drops warm-up rows, each ticker's last row (no targets), rows before the
    first macro date and rows with missing bar fields.
    """
    joined = asof_join_calendar(metrics, macro_daily.select("date", *MACRO_COLUMNS), "bar_date", "date")
    return joined.select(*MODEL_COLUMNS).dropna()


def _ratios() -> dict[str, Column]:
    return {
        "momentum_ratio_s_m": F.try_divide(F.col("ma_20"), F.col("ma_50")),
        "momentum_ratio_m_l": F.try_divide(F.col("ma_50"), F.col("ma_200")),
        "volatility_ratio": F.try_divide(F.col("realized_vol_10d"), F.col("realized_vol_20d") + EPSILON),
        "price_zscore": clip(
            F.try_divide(F.col("close") - F.col("ma_20"), F.col("realized_vol_10d") + EPSILON), -5.0, 5.0
        ),
    }


def row_features() -> dict[str, Column]:
    """The training features that follow from the others of the same row (``ROW_COLUMNS``)."""
    return {
        "price_range": F.col("high") - F.col("low"),
        "price_range_pct": F.try_divide(F.col("high") - F.col("low"), F.col("close")),
        "volume_ratio": F.try_divide(F.col("volume"), F.col("volume_ma_20")),
        **_ratios(),
    }


def _with_ratios(rows: DataFrame) -> DataFrame:
    """Lagged returns, moving-average ratios, a volatility ratio and a clipped z-score of each ticker's rows."""
    w = series_window()
    return rows.withColumns({**{f"return_pct_lag_{n}": F.lag("return_pct", n).over(w) for n in (1, 2, 3)}, **_ratios()})


def training_features(model: DataFrame) -> DataFrame:
    """Lagged returns, moving-average ratios, a volatility ratio and a clipped z-score.

    Lags count rows of the model table (after its drop), so each ticker loses
    its first three rows here.
    """
    return _with_ratios(model).select(*TRAINING_COLUMNS).dropna()


def scoring_features(metrics: DataFrame) -> DataFrame:
    """The inputs of trained models by the formulas of their training, for every bar and also the latest.

    Unlike :func:`training_features` this needs no next day.  Macro values are left to the caller; ``return_ma_20`` is
    the mean of 20 lagged returns and null until all of them exist.
    """
    bars = metrics.drop("target_return_next", "target_vol_next").dropna()
    return _with_ratios(bars).withColumn("return_ma_20", rolling_mean("return_pct_lag_1", series_window(), 20))


def serving_features(bars: DataFrame) -> DataFrame:
    """Technical features as the scoring service computes them, with full windows.

    Log-return volatility annualised by sqrt(252), ratios with :func:`div0`,
    a true 20-row price z-score and a 14-row simple-mean RSI that is 50 when
    undefined.  Rows with any missing value are dropped, so a clean series
    loses its first 199 rows.
    """
    w = series_window()
    prev_close = F.lag("close").over(w)
    means = {
        "ma_20": ("close", 20, 20),
        "ma_50": ("close", 50, 50),
        "ma_200": ("close", 200, 200),
        "volume_ma_20": ("volume", 20, 20),
    }
    step1 = with_long_means(bars.select(*BAR_FIELDS), means, w).withColumns(
        {
            "return_pct": pct_change("close", w),
            "log_return": F.log(F.try_divide(F.col("close"), prev_close)),
            "price_range": F.col("high") - F.col("low"),
            "_prev_close": prev_close,
            "_prev_volume": F.lag("volume").over(w),
            "momentum_5d": pct_change("close", w, 5),
            "momentum_20d": pct_change("close", w, 20),
            "momentum_60d": pct_change("close", w, 60),
            "_close_std_20": rolling_std("close", w, 20),
            "_delta": F.col("close") - prev_close,
        }
    )
    step2 = step1.withColumns(
        {
            "_vol10": rolling_std("log_return", w, 10),
            "_vol20": rolling_std("log_return", w, 20),
            "_gain": F.when(F.col("_delta") > 0, F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0)),
            "_loss": F.when(F.col("_delta") < 0, -F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0)),
            "return_pct_lag_1": F.lag("return_pct", 1).over(w),
            "return_pct_lag_2": F.lag("return_pct", 2).over(w),
            "return_pct_lag_3": F.lag("return_pct", 3).over(w),
        }
    )
    avg_gain = rolling_mean("_gain", w, 14)
    avg_loss = rolling_mean("_loss", w, 14)
    rs = F.when(avg_loss != 0, avg_gain / avg_loss)
    step3 = step2.withColumns(
        {
            "realized_vol_10d": F.col("_vol10") * SQRT_252,
            "realized_vol_20d": F.col("_vol20") * SQRT_252,
            "rolling_std_20": F.col("_vol20"),
            "ma20": F.col("ma_20"),
            "ma50": F.col("ma_50"),
            "ma200": F.col("ma_200"),
            "price_range_pct": div0("price_range", "_prev_close"),
            "volume_ratio": div0(F.col("volume").cast("double"), F.col("_prev_volume").cast("double")),
            "momentum_ratio_s_m": div0("momentum_5d", "momentum_20d"),
            "momentum_ratio_m_l": div0("momentum_20d", "momentum_60d"),
            "price_zscore": div0(F.col("close") - F.col("ma_20"), F.col("_close_std_20")),
            "rsi": F.coalesce(100 - 100 / (1 + rs), F.lit(50.0)),
        }
    )
    step4 = step3.withColumn("volatility_ratio", div0("realized_vol_10d", "realized_vol_20d"))
    return step4.select(*SERVING_COLUMNS).dropna()


def analysis_dataset(
    bars: DataFrame,
    fundamentals: DataFrame,
    marks: DataFrame,
    macro_daily: DataFrame,
) -> DataFrame:
    """The 16-column percent-scale analysis table read by the SQL reports.

    One row per bar.  Fundamentals (EPS, revenue) and valuation marks (PE,
    debt/equity, search trend) are the ticker's latest on or before the bar's
    date; fundamentals are dated at period end, before publication, a
    look-ahead kept on purpose.  Funds rate, CPI and VIX come from the
    calendar-day macro table on the bar's date.  No row is dropped.
    """
    w = series_window()
    ret = 100 * pct_change("close", w)
    pct = bars.select("ticker", "bar_date", "close", "volume").withColumn("return_pct", ret)
    pct = pct.withColumns(
        {
            "realized_vol_20d": rolling_std("return_pct", w, 20, 10),
            "_vol10": rolling_std("return_pct", w, 10, 5),
        }
    ).withColumns(
        {
            "target_price": F.lead("close").over(w),
            "target_vol": F.lead("_vol10").over(w),
        }
    ).drop("_vol10")
    fund = fundamentals.select(
        "ticker", F.col("date").alias("_fdate"), F.col("reported_eps").alias("eps"), "revenue"
    )
    # Identical copies of a mark carry the same values, so they need no de-duplication here.
    mk = marks.select(
        "ticker",
        F.col("mark_date").alias("_mdate"),
        "pe_ratio",
        "debt_to_equity",
        F.col("trend_score").alias("google_trends"),
    )
    with_fund = asof_join_by(pct, fund, "ticker", "bar_date", "_fdate", ["eps", "revenue"])
    with_marks = asof_join_by(
        with_fund, mk, "ticker", "bar_date", "_mdate", ["pe_ratio", "debt_to_equity", "google_trends"]
    )
    macro = macro_daily.select(F.col("date").alias("bar_date"), "fed_funds_rate", "cpi", "vix")
    joined = with_marks.join(broadcast_if_bounded(macro, CALENDAR_BROADCAST_ROWS), "bar_date", "left")
    return joined.select(F.col("bar_date").alias("date"), *ANALYSIS_COLUMNS[1:])
