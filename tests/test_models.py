"""Planted-signal checks of the model operators on small tables built here."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tidemark.operators.ranks import spread_rank


def _panel(spark, n_tickers=3, n=160, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(n_tickers):
        for i in range(n):
            a, b = float(rng.normal()), float(rng.normal())
            rows.append((f"T{t}", dt.date(2020, 1, 1) + dt.timedelta(days=i), a, b, 2.0 * a - b + 0.1 * t))
    return spark.createDataFrame(rows, "ticker string, bar_date date, a double, b double, y double")


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_over_ranges_equal_plain_ranks(spark, descending):
    rng = np.random.default_rng(1)
    rows = [("big" if i % 3 else "small", None if i % 11 == 0 else float(rng.integers(0, 900)) / 7) for i in range(3000)] + [("nulls", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    plain = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(order)))
    found = spread_rank(df, ["g"], "v", "r", descending)
    assert found.exceptAll(plain).count() == 0 and found.count() == len(rows)
    assert spread_rank(df.limit(0), ["g"], "v", "r").count() == 0
