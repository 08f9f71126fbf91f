"""Rolling means over long frames, and samples that are built where a series lies."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import features as feat
from tidemark.operators.splits import sequences
from tidemark.operators.windows import rolling_mean, series_window, with_long_means

D0 = dt.date(2020, 1, 1)


def series(spark, ticker, values):
    rows = [(ticker, D0 + dt.timedelta(days=i), v, v, v, v, 100 + i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, open double, high double, low double, close double, volume bigint")


def steps_of(df):
    """The physical plan; of one that has run, its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_long_means_equal_plain_frames(spark):
    gaps = [None if i % 7 == 3 or 60 <= i < 90 else 50 + math.sin(i) for i in range(260)]
    gaps[120] = math.inf
    rows = series(spark, "A", gaps).unionByName(series(spark, "B", [1.0, 2.0, 3.0] * 10))
    w = series_window()
    means = {"m20": ("close", 20, 1), "m50": ("close", 50, 25), "m200": ("close", 200, 100), "v20": ("volume", 20, 20)}
    out = with_long_means(rows, means, w)
    assert out.columns == [*rows.columns, *means]
    both = out.withColumns({f"plain_{name}": rolling_mean(c, w, n, least) for name, (c, n, least) in means.items()}).collect()
    for row in both:
        for name in means:
            assert row[name] == (None if row[f"plain_{name}"] is None else pytest.approx(row[f"plain_{name}"], rel=1e-13)), (name, row)


@pytest.mark.parametrize("features", [feat.price_metrics, feat.serving_features])
def test_no_feature_reads_two_hundred_rows_again_for_every_row(spark, features):
    plan = features(series(spark, "A", [1.0, 2.0]))._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -9," in plan
    assert "RowFrame, -49," not in plan and "RowFrame, -199," not in plan


def test_samples_keep_to_a_ticker_and_a_split_without_another_sort(spark):
    rows = series(spark, "A", [float(i) for i in range(25)]).unionByName(series(spark, "B", [100.0 + i for i in range(3)]))
    rows = rows.withColumn("pooled_split", F.when(F.col("bar_date") < D0 + dt.timedelta(days=12), "train").otherwise("test"))
    ordered = rows.withColumn("before", F.lag("close").over(series_window()))
    out = sequences(ordered, ["close", "volume"], label="close")
    found = {(r["ticker"], r["split"], r["label"]): r["steps"] for r in out.collect()}
    expected = [("train", i) for i in (10, 11)] + [("test", i) for i in (22, 23, 24)]
    assert found == {("A", split, float(i)): [[float(j), 100.0 + j] for j in range(i - 10, i)] for split, i in expected}
    assert steps_of(out).count("Exchange hashpartitioning") == 1 and steps_of(out).count("Sort [") == 1
