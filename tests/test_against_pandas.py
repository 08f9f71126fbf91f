"""Statistics, audits and scores equal plain pandas and NumPy on a small panel with gaps, ties and a constant column."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import evaluation as ev
from tidemark.operators import quality

COLUMNS = ["close", "return_pct", "flat"]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(8)
    days = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(150)]
    frame = pd.DataFrame([(t, d) for t in ("A", "B", "C") for d in days], columns=["ticker", "bar_date"])
    frame["close"] = rng.integers(1, 60, len(frame)) / 4
    frame["return_pct"] = np.where(rng.random(len(frame)) < 0.1, np.nan, rng.standard_t(2, len(frame)) / 100)
    frame["flat"] = 2.0
    return frame


@pytest.fixture(scope="module")
def panel(spark, data):
    rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row) for row in data.itertuples(index=False, name=None)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, close double, return_pct double, flat double")


def test_audits(data, panel):
    for row in quality.sigma_outliers(panel, COLUMNS).collect():
        x = data[row.column_name].dropna()
        beyond = ((x - x.mean()).abs() > 3 * x.std()).sum() if x.std() else 0
        assert list(row)[1:] == pytest.approx([len(x), x.min(), x.max(), x.mean(), x.std(), beyond])
    empty = quality.sigma_outliers(panel.limit(0), COLUMNS)
    assert empty.count() == 0 and empty.columns == ["column_name", "n", "min", "max", "mean", "std", "outliers"]


def test_forecast_scores(spark, data):
    rng = np.random.default_rng(9)
    x = data.dropna()[["ticker", "bar_date", "return_pct"]].rename(columns={"return_pct": "y_true"})
    x["y_pred"] = (x["y_true"] + rng.normal(0, 0.02, len(x))).round(2)
    pred = spark.createDataFrame([("m", *row) for row in x.itertuples(index=False, name=None)],
                                 "model string, ticker string, bar_date date, y_true double, y_pred double")
    error = x["y_true"] - x["y_pred"]
    (row,) = ev.error_measures(pred, ["model"]).collect()
    assert (row.n, row.rmse, row.mae, row.r2) == pytest.approx(
        (len(x), math.sqrt((error**2).mean()), error.abs().mean(), 1 - (error**2).mean() / x["y_true"].var(ddof=0)))
    correlation = x["y_true"].rank().corr(x["y_pred"].rank())
    assert ev.pooled_rank_ic(pred, ["model"]).first().ic == pytest.approx(correlation)
    for row in ev.group_rank_ic(pred, ["ticker"]).collect():
        own = x[x["ticker"] == row.ticker]
        assert row.ic == pytest.approx(own["y_true"].rank().corr(own["y_pred"].rank()))
    for row in ev.strategy_sharpe(pred).collect():
        own = x[x["ticker"] == row.ticker]
        earned = own["y_true"].where(own["y_pred"] > 0, 0.0)
        assert (row.mean_return, row.sharpe) == pytest.approx((earned.mean(), earned.mean() / earned.std(ddof=0) * math.sqrt(252)))
    up = {row.label: row for row in ev.direction_report(pred).collect()}["Up"]
    hits = ((x["y_true"] > 0) & (x["y_pred"] > 0)).sum()
    assert (up.precision, up.recall, up.support) == pytest.approx((hits / (x["y_pred"] > 0).sum(), hits / (x["y_true"] > 0).sum(), (x["y_true"] > 0).sum()))
