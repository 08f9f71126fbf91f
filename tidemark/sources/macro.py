"""Macroeconomic series: current values, the calendar-day table and trading-day alignment.

The macro observation table has a fixed size (six series since 2010, a few
vintages each), so its derived tables are bounded by the number of calendar
days covered and are safe to broadcast; the size is still checked before a
broadcast hint is given (see :mod:`tidemark.operators.asof`).
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series identifiers and the column each one becomes, in output order.
MACRO_SERIES = [
    ("DFF", "fed_funds_rate"),
    ("CPIAUCSL", "cpi"),
    ("UNRATE", "unemployment_rate"),
    ("GDP", "gdp"),
    ("T10Y2Y", "yield_curve_10y_2y"),
    ("VIXCLS", "vix"),
]
MACRO_COLUMNS = [name for _, name in MACRO_SERIES]


def current_observations(observations: DataFrame) -> DataFrame:
    """Current value of each (series_id, obs_date): the value of its latest vintage.

    Only the six known series are kept, and an observation whose current value
    is missing is dropped (an older vintage does not stand in for it).
    """
    ids = [sid for sid, _ in MACRO_SERIES]
    return (
        observations.filter(F.col("series_id").isin(ids))
        .groupBy("series_id", "obs_date")
        .agg(F.max_by(F.struct("value"), "vintage_date").alias("cur"))
        .select("series_id", "obs_date", F.col("cur.value").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def _wide(current: DataFrame, date_col: str) -> DataFrame:
    """Pivot long (series_id, date, value) rows into one column per series."""
    ids = [sid for sid, _ in MACRO_SERIES]
    wide = current.groupBy(date_col).pivot("series_id", ids).agg(F.first("value"))
    return wide.select(date_col, *[F.col(sid).alias(name) for sid, name in MACRO_SERIES])


def macro_daily(observations: DataFrame) -> DataFrame:
    """Calendar-day macro table: every day from the first to the last observation.

    Each series' value on a day is its current value at the latest observation
    date on or before that day (forward fill); days before a series' first
    observation take that first value (backward fill, a deliberate look-ahead
    kept from the original pipeline).  Built as per-series validity intervals
    expanded into days, so no window spans the whole calendar.
    """
    cur = current_observations(observations)
    # Two dates: the calendar span of the table.
    bounds = cur.agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    w = Window.partitionBy("series_id").orderBy("obs_date")
    intervals = (
        cur.withColumn("next_date", F.lead("obs_date").over(w))
        .withColumn("is_first", F.row_number().over(w) == 1)
        .select(
            "series_id",
            "value",
            F.explode(
                F.sequence(
                    F.when(F.col("is_first"), lo).otherwise(F.col("obs_date")),
                    F.coalesce(F.date_sub("next_date", 1), hi),
                )
            ).alias("date"),
        )
    )
    return _wide(intervals, "date")


def _known_values(series: pd.DataFrame) -> pd.DataFrame:
    """Value of one series from each day on which something was published: that of its latest non-missing observation."""
    rows = series.assign(date=series[["obs_date", "vintage_date"]].max(axis=1)).sort_values(["date", "vintage_date"])
    values: dict = {}
    newest: list = []
    out = []
    for date, published in rows.groupby("date", sort=True):
        for obs, value in zip(published["obs_date"], published["value"], strict=True):
            values[obs] = value
            if not pd.isna(value):
                heapq.heappush(newest, -obs.toordinal())
        while newest and pd.isna(values[dt.date.fromordinal(-newest[0])]):
            heapq.heappop(newest)
        out.append((date, values[dt.date.fromordinal(-newest[0])] if newest else None))
    known = pd.DataFrame(out, columns=["date", "value"]).astype({"value": "float64"})
    return known.assign(series_id=series["series_id"].iloc[0])[["series_id", "date", "value"]]


def published_macro(observations: DataFrame, last_day: dt.date) -> DataFrame:
    """Calendar-day macro table up to ``last_day`` that holds on each day only what was published by then.

    An observation has the value of its latest vintage so far, and a series that of its latest observation with a value.
    Later revisions change later days alone.  The observations have a fixed size, so a task can hold a series.
    """
    ids = [sid for sid, _ in MACRO_SERIES]
    known = observations.where(F.col("series_id").isin(ids)).select("series_id", "obs_date", "vintage_date", "value").groupBy("series_id").applyInPandas(
        _known_values, "series_id string, date date, value double")
    following = F.lead("date").over(Window.partitionBy("series_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest("date", F.lit(last_day)))
    days = known.withColumn("until", until).select("series_id", "value", F.explode(F.sequence("date", "until")).alias("date"))
    return _wide(days, "date")


def trading_day_macro(observations: DataFrame, bars: DataFrame) -> DataFrame:
    """Macro values aligned to the distinct trading dates of the bars.

    A value counts only if observed exactly on a trading date; gaps are then
    filled forward, and leading gaps backward, over trading dates only.  The
    fill runs in one ordered window over the distinct dates, which are bounded
    by the calendar (about 250 a year) whatever the number of series.
    """
    cur = current_observations(observations)
    dates = bars.select(F.col("bar_date").alias("date")).distinct()
    on_dates = _wide(cur.withColumnRenamed("obs_date", "date"), "date")
    joined = dates.join(on_dates, "date", "left")
    fwd = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return joined.select(
        "date",
        *[
            F.coalesce(F.last(c, True).over(fwd), F.first(c, True).over(bwd)).alias(c)
            for c in MACRO_COLUMNS
        ],
    )


def macro_snapshot(bars: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Current macro inputs for scoring from the bars table.

    Fixed defaults, overridden by the latest volatility-index close (``^VOLX``)
    and by the yield spread ``^TY10 - ^TB13 / 10`` (the bill yield is quoted in
    tenths of a percent) when both quotes exist.  Exactly one row.
    """
    d = dict(SCORING_DEFAULTS if defaults is None else defaults)
    symbols = ["^VOLX", "^TY10", "^TB13"]
    latest = (
        bars.filter(F.col("ticker").isin(symbols))
        .groupBy()
        .agg(
            *[
                F.max_by(F.col("close"), F.when(F.col("ticker") == s, F.col("bar_date"))).alias(s)
                for s in symbols
            ]
        )
    )
    vix = F.coalesce(F.col("^VOLX"), F.lit(d["vix"]))
    spread = F.when(
        F.col("^TY10").isNotNull() & F.col("^TB13").isNotNull(), F.col("^TY10") - F.col("^TB13") / 10
    ).otherwise(F.lit(d["yield_curve_10y_2y"]))
    return latest.select(
        F.lit(d["fed_funds_rate"]).alias("fed_funds_rate"),
        F.lit(d["cpi"]).alias("cpi"),
        F.lit(d["unemployment_rate"]).alias("unemployment_rate"),
        F.lit(d["gdp"]).alias("gdp"),
        spread.alias("yield_curve_10y_2y"),
        vix.alias("vix"),
    )


# Default macro inputs of the scoring service, used when no better value is known.
SCORING_DEFAULTS = {
    "fed_funds_rate": 3.90,
    "cpi": 3.0,
    "unemployment_rate": 4.35,
    "gdp": 4.0,
    "yield_curve_10y_2y": 0.52,
    "vix": 16.37,
}
