"""Analytical reports over the bars and the analysis table.

Each report is one or two aggregates keyed by ticker (and regime); per-ticker
baselines use a partition-by-ticker window instead of a second scan and join.
Rounding is half away from zero, as Spark's ``round`` does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_ticker
from tidemark.operators.ranks import spread_rank

SQRT_252 = math.sqrt(252.0)


def performance_summary(analysis: DataFrame) -> DataFrame:
    """Per ticker: latest and earliest close, total return in percent, mean volume."""
    g = analysis.groupBy("ticker").agg(
        F.max_by("close", "date").alias("latest_price"),
        F.min_by("close", "date").alias("earliest_price"),
        F.avg("volume").alias("avg_volume"),
    )
    return g.select(
        "ticker",
        "latest_price",
        "earliest_price",
        (F.try_divide(F.col("latest_price") - F.col("earliest_price"), F.col("earliest_price")) * 100).alias(
            "total_return_pct"
        ),
        "avg_volume",
    )


def volatility_spikes(analysis: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Days with 20-day volatility above ``threshold`` percent and volume above the ticker's mean.

    The mean volume covers all of the ticker's days, whatever their volatility.
    """
    w = Window.partitionBy("ticker")
    with_avg = analysis.select("date", "ticker", "volume", "realized_vol_20d").withColumn(
        "avg_vol", F.avg("volume").over(w)
    )
    return with_avg.filter((F.col("realized_vol_20d") > threshold) & (F.col("volume") > F.col("avg_vol")))


def spike_counts(spikes: DataFrame) -> DataFrame:
    """Number of spike days per ticker; tickers without spikes are absent."""
    return spikes.groupBy("ticker").agg(F.count(F.lit(1)).alias("high_vol_days"))


def style_classes(analysis: DataFrame) -> DataFrame:
    """Value, Growth or Balanced from PE and debt/equity of each ticker's latest row.

    Value: PE < 30 and debt/equity < 1; Growth: PE >= 30; otherwise Balanced
    (a null in a compared value makes that comparison false).
    """
    latest = analysis.groupBy("ticker").agg(
        F.max_by(F.struct("pe_ratio", "debt_to_equity"), "date").alias("v")
    )
    pe, de = F.col("v.pe_ratio"), F.col("v.debt_to_equity")
    category = (
        F.when((pe < 30) & (de < 1), F.lit("Value")).when(pe >= 30, F.lit("Growth")).otherwise(F.lit("Balanced"))
    )
    return latest.select("ticker", pe.alias("pe_ratio"), de.alias("debt_to_equity"), category.alias("stock_category"))


def vix_regime(vix) -> F.Column:
    """High above 25, Low below 20, otherwise (null included) Medium."""
    v = F.col(vix) if isinstance(vix, str) else vix
    return F.when(v > 25, F.lit("High")).when(v < 20, F.lit("Low")).otherwise(F.lit("Medium"))


def rate_regime(rate) -> F.Column:
    """Low_Rate below 3, Medium_Rate up to 4, otherwise (null included) High_Rate."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(r < 3, F.lit("Low_Rate")).when(r <= 4, F.lit("Medium_Rate")).otherwise(F.lit("High_Rate"))


def vix_regime_returns(analysis: DataFrame) -> DataFrame:
    """Mean percent return per volatility regime and ticker, with days per stock per regime.

    ``days_per_stock`` is the regime's row count over all tickers divided by
    the number of distinct tickers with returns.
    """
    rows = analysis.filter(F.col("return_pct").isNotNull()).withColumn("vix_regime", vix_regime("vix"))
    g = rows.groupBy("vix_regime", "ticker").agg(
        F.round(F.avg("return_pct"), 3).alias("avg_return"), F.count(F.lit(1)).alias("_n")
    )
    # One row per regime, so this side of the join is small whatever the number of tickers.
    days = g.groupBy(F.col("vix_regime").alias("_regime")).agg(F.sum("_n").alias("_days"))
    tickers = g.agg(F.count_distinct("ticker")).scalar()
    return g.join(F.broadcast(days), F.col("vix_regime").eqNullSafe(F.col("_regime"))).select(
        "vix_regime",
        "ticker",
        "avg_return",
        (F.col("_days") / tickers).alias("days_per_stock"),
    )


def rate_regime_scores(analysis: DataFrame) -> DataFrame:
    """Risk-adjusted percent return of every ticker within each funds-rate regime.

    Per (regime, ticker): mean return and population std rounded to 3 places,
    their ratio (from the rounded values) rounded to 4 and null at zero std,
    regime volume over all-row volume (each rounded to 0) rounded to 2, and day
    count.  One aggregate over the table; the
    all-row volume comes from the same groups through a per-ticker window.
    """
    regime = F.when(F.col("return_pct").isNotNull(), rate_regime("fed_funds_rate"))
    g = analysis.groupBy("ticker", regime.alias("rate_regime")).agg(
        F.avg("return_pct").alias("_mean"),
        F.stddev_pop("return_pct").alias("_std"),
        F.count(F.lit(1)).alias("days_traded"),
        F.sum("volume").alias("_vsum"),
        F.count("volume").alias("_vcnt"),
    )
    per_ticker = Window.partitionBy("ticker")
    overall = F.round(F.try_divide(F.sum("_vsum").over(per_ticker), F.sum("_vcnt").over(per_ticker)), 0)
    scored = g.withColumn("_overall", overall).filter(F.col("rate_regime").isNotNull())
    avg_return = F.round("_mean", 3)
    volatility = F.round("_std", 3)
    regime_volume = F.round(F.try_divide(F.col("_vsum"), F.col("_vcnt")), 0)
    return scored.select(
        "rate_regime",
        "ticker",
        avg_return.alias("avg_return"),
        volatility.alias("volatility"),
        F.round(F.when(volatility != 0, avg_return / volatility), 4).alias("sharpe_ratio"),
        F.round(F.try_divide(regime_volume, F.col("_overall")), 2).alias("volume_ratio"),
        F.col("days_traded").cast("bigint").alias("days_traded"),
    )


def rate_regime_ranking(scores: DataFrame) -> DataFrame:
    """Rank the tickers of each funds-rate regime by their ratio, the highest first; ties leave gaps, nulls come last."""
    return spread_rank(scores, ["rate_regime"], "sharpe_ratio", "performance_rank", descending=True)


def latest_n(df: DataFrame, n: int, key: str = "ticker", order: str = "bar_date") -> DataFrame:
    """Each key's ``n`` rows with the greatest ``order``, numbered 1 (newest) upward as ``recency``.

    The rank filter lets Spark keep only the top rows per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)


def recent_bars(bars: DataFrame, n: int = 30) -> DataFrame:
    """The last ``n`` bars of every ticker, newest first."""
    return latest_n(bars, n).select(
        "ticker", F.col("recency").cast("int").alias("recency"), "bar_date", "open", "high", "low", "close", "volume"
    )


def market_snapshot(bars: DataFrame) -> DataFrame:
    """Latest price, change, percent change and volume per series from its two latest bars.

    Series with a single bar are omitted.
    """
    last2 = latest_n(bars.select("ticker", "bar_date", "close", "volume"), 2)
    g = last2.groupBy("ticker").agg(
        F.max_by(F.struct("bar_date", "close", "volume"), "bar_date").alias("cur"),
        F.min_by("close", "bar_date").alias("prev_close"),
        F.count(F.lit(1)).alias("_n"),
    )
    change = F.col("cur.close") - F.col("prev_close")
    return g.filter(F.col("_n") >= 2).select(
        "ticker",
        F.col("cur.bar_date").alias("bar_date"),
        F.col("cur.close").alias("price"),
        change.alias("change"),
        (F.try_divide(change, F.col("prev_close")) * 100).alias("change_pct"),
        F.col("cur.volume").alias("volume"),
    )


def series_summary(bars: DataFrame, serving: DataFrame, lookback_days: int = 378) -> DataFrame:
    """Per-ticker analysis panel over a look-back of ``lookback_days`` calendar days.

    Last price and range extremes come from the bars in the window; return
    volatility, Sharpe ratio, last RSI and moving-average flags come from the
    serving-feature rows inside the same window.
    """
    last = F.max("bar_date").over(Window.partitionBy("ticker"))
    windowed = bars.select("ticker", "bar_date", "close", "high", "low").withColumn("_last", last).filter(
        F.col("bar_date") >= F.date_sub("_last", lookback_days)
    )
    panel = windowed.groupBy("ticker").agg(
        F.max("bar_date").alias("last_date"),
        F.max_by("close", "bar_date").alias("last_price"),
        F.max("high").alias("period_high"),
        F.min("low").alias("period_low"),
    )
    feats = serving.select("ticker", "bar_date", "return_pct", "rsi", "close", "ma_50", "ma_200").join(
        panel.select("ticker", "last_date"), "ticker"
    ).filter(
        (F.col("bar_date") >= F.date_sub("last_date", lookback_days)) & (F.col("bar_date") <= F.col("last_date"))
    )
    stats = feats.groupBy("ticker").agg(
        F.stddev_samp("return_pct").alias("daily_vol"),
        F.avg("return_pct").alias("_mean"),
        F.max_by(F.struct("rsi", "close", "ma_50", "ma_200"), "bar_date").alias("_last"),
    )
    out = panel.join(stats, "ticker", "left")
    return out.select(
        "ticker",
        "last_date",
        "last_price",
        "period_high",
        "period_low",
        "daily_vol",
        (F.col("daily_vol") * SQRT_252).alias("annual_vol"),
        F.when(F.col("daily_vol") != 0, F.col("_mean") / F.col("daily_vol") * SQRT_252).alias("sharpe"),
        F.col("_last.rsi").alias("last_rsi"),
        (F.col("_last.close") > F.col("_last.ma_50")).alias("above_ma50"),
        (F.col("_last.close") > F.col("_last.ma_200")).alias("above_ma200"),
    )


def period_close_means(model: DataFrame) -> DataFrame:
    """Mean close per ticker and calendar month and quarter, labelled by the period's last day.

    Quarter means are rolled up from the month sums, so each quarter is the
    row-weighted mean of its months and the table is scanned once.
    """
    months = model.groupBy("ticker", F.last_day("bar_date").alias("period_end")).agg(
        F.sum("close").alias("_sum"), F.count(F.lit(1)).alias("n")
    )
    quarter_end = F.last_day(F.add_months(F.trunc("period_end", "quarter"), 2))
    quarters = months.groupBy("ticker", quarter_end.alias("period_end")).agg(
        F.sum("_sum").alias("_sum"), F.sum("n").alias("n")
    )
    def shape(df: DataFrame, period: str) -> DataFrame:
        return df.select(
            "ticker",
            F.lit(period).alias("period"),
            "period_end",
            (F.col("_sum") / F.col("n")).alias("mean_close"),
            F.col("n").cast("bigint").alias("n"),
        )

    return shape(months, "month").unionByName(shape(quarters, "quarter"))


def seasonal_subseries(period_means: DataFrame) -> DataFrame:
    """Attach the season (month or quarter of the year) and each season's mean across years."""
    season = F.when(F.col("period") == "month", F.month("period_end")).otherwise(F.quarter("period_end"))
    with_season = period_means.withColumn("season", season.cast("int"))
    w = Window.partitionBy("ticker", "period", "season")
    return with_season.select(
        "ticker", "period", "period_end", "season", "mean_close", F.avg("mean_close").over(w).alias("season_mean")
    )


def universe_coverage(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Tickers listed without bars, and tickers with bars that are not listed."""
    listed = universe.select("ticker").distinct().withColumn("_l", F.lit(True))
    traded = bars.select("ticker").distinct().withColumn("_t", F.lit(True))
    both = listed.join(traded, "ticker", "full")
    return both.filter(F.col("_l").isNull() | F.col("_t").isNull()).select(
        "ticker",
        F.when(F.col("_t").isNull(), F.lit("listed_without_bars")).otherwise(F.lit("bars_not_listed")).alias("side"),
    )


def pending_series(universe: DataFrame, stored: DataFrame, job: str, budget: int) -> DataFrame:
    """Listed tickers not stored yet, in list order, capped at the run's request budget."""
    listed = universe.groupBy("ticker").agg(F.min("list_pos").alias("list_pos"))
    pending = listed.join(stored.select("ticker").distinct(), "ticker", "left_anti")
    w = Window.orderBy("list_pos", "ticker")
    ranked = pending.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= budget)
    return ranked.select(F.lit(job).alias("job"), F.col("rank").cast("int").alias("rank"), "ticker", "list_pos")


def profile_lookup(requests: DataFrame, profiles: DataFrame, missing: str = "N/A") -> DataFrame:
    """Company profile of each request's upper-cased ticker, ``N/A`` where unknown or missing."""
    fields = [c for c in profiles.columns if c != "ticker"]
    req = requests.select("request_id", clean_ticker("ticker_text").alias("ticker"))
    joined = req.join(profiles, "ticker", "left")
    return joined.select("request_id", "ticker", *[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in fields])


def indicator_signals(serving: DataFrame) -> DataFrame:
    """Candle colour (red when close < open) and RSI zone (above 70, below 30) of each serving row."""
    return serving.select(
        "ticker",
        "bar_date",
        "close",
        "rsi",
        F.when(F.col("close") < F.col("open"), F.lit("red")).otherwise(F.lit("green")).alias("candle"),
        F.when(F.col("rsi") > 70, F.lit("overbought")).when(F.col("rsi") < 30, F.lit("oversold")).otherwise(F.lit("neutral")).alias("rsi_zone"),
    )


def macro_from_panel(model: DataFrame, macro_cols: list[str]) -> DataFrame:
    """One macro row per trading date, taken from that date's row with the smallest ticker."""
    g = model.groupBy("bar_date").agg(F.min_by(F.struct(*macro_cols), "ticker").alias("m"))
    return g.select("bar_date", *[F.col("m").getField(c).alias(c) for c in macro_cols])
