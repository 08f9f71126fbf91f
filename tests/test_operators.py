"""Edge cases of the operators on small tables built here (odd rows included)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import clip, div0, parse_decimal
from tidemark.operators import evaluation as ev
from tidemark.operators import features as feat
from tidemark.operators import reports as rep
from tidemark.operators.asof import asof_join_calendar
from tidemark.operators.quantiles import column_quantiles, exact_quantiles
from tidemark.sources import bars as bars_src
from tidemark.sources.tables import PRICE_BARS

D0 = dt.date(2024, 1, 1)


def bars_df(spark, closes, ticker="AAA", volume=100):
    rows = [(ticker, D0 + dt.timedelta(days=i), c, c, c, c, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, open double, high double, low double, close double, volume bigint")


def test_returns_and_next_targets(spark):
    out = feat.price_metrics(bars_df(spark, [100.0, 110.0, 99.0])).orderBy("bar_date").collect()
    assert out[0]["return_pct"] is None
    assert out[1]["return_pct"] == pytest.approx(0.10)
    assert out[2]["return_pct"] == pytest.approx(-0.10)
    assert [r["target_return_next"] for r in out[:2]] == [pytest.approx(0.10), pytest.approx(-0.10)]
    assert out[2]["target_return_next"] is None


def test_clean_series_warmups(spark):
    closes = [100 + math.sin(i) for i in range(300)]
    m = feat.price_metrics(bars_df(spark, closes)).orderBy("bar_date").collect()
    first_vol = next(i for i, r in enumerate(m) if r["realized_vol_10d"] is not None)
    first_ma200 = next(i for i, r in enumerate(m) if r["ma_200"] is not None)
    assert first_vol == 5 and first_ma200 == 99
    macro = spark.createDataFrame([(D0 - dt.timedelta(days=1), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)],
                                  "date date, fed_funds_rate double, cpi double, unemployment_rate double, gdp double, yield_curve_10y_2y double, vix double")
    model = feat.model_table(feat.price_metrics(bars_df(spark, closes)), macro)
    assert feat.training_features(model).count() == 197
    assert feat.serving_features(bars_df(spark, closes)).count() == 101


def test_rsi_extremes(spark):
    up = feat.serving_features(bars_df(spark, [float(i + 1) for i in range(215)])).orderBy(F.desc("bar_date")).first()
    down = feat.serving_features(bars_df(spark, [float(400 - i) for i in range(215)])).orderBy(F.desc("bar_date")).first()
    assert up["rsi"] == 50.0
    assert down["rsi"] == 0.0


def test_div0_clip_and_parsing(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(div0("a", "b")).collect()] == [0.0, None, None, 1.5]
    assert spark.range(1).select(clip(F.lit(None).cast("double"), -5, 5)).first()[0] is None
    texts = spark.createDataFrame([(" 4.25 ",), ("4,25",), ("NaN",), ("inf",), ("1e1",), ("abc",), ("٤",), ("",), (None,), ("-.5",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal("t")).collect()] == [4.25, None, None, None, 10.0, None, None, None, None, -0.5]


def test_regimes_and_classes(spark):
    vix = spark.createDataFrame([(19.99,), (20.0,), (25.0,), (25.01,), (None,)], "v double")
    assert [r[0] for r in vix.select(rep.vix_regime("v")).collect()] == ["Low", "Medium", "Medium", "High", "Medium"]
    rate = spark.createDataFrame([(2.99,), (3.0,), (4.0,), (4.01,), (None,)], "v double")
    assert [r[0] for r in rate.select(rep.rate_regime("v")).collect()] == ["Low_Rate", "Medium_Rate", "Medium_Rate", "High_Rate", "High_Rate"]
    rows = [(f"T{i}", D0, pe, de) for i, (pe, de) in enumerate([(29.0, 0.5), (29.0, 1.0), (30.0, 0.5), (None, 0.5)])]
    a = spark.createDataFrame(rows, "ticker string, date date, pe_ratio double, debt_to_equity double")
    got = {r["ticker"]: r["stock_category"] for r in rep.style_classes(a).collect()}
    assert got == {"T0": "Value", "T1": "Balanced", "T2": "Growth", "T3": "Balanced"}


def test_asof_join_edges(spark):
    right = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0), (dt.date(2024, 1, 4), None)], "date date, v double")
    left = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (dt.date(2024, 1, 3),), (dt.date(2024, 1, 9),)], "d date")
    got = {r["d"]: r["v"] for r in asof_join_calendar(left, right, "d", "date").collect()}
    assert got == {dt.date(2024, 1, 1): None, dt.date(2024, 1, 2): 1.0, dt.date(2024, 1, 3): 1.0, dt.date(2024, 1, 9): None}


def test_ingest_rules_and_order_independence(spark):
    t = dt.datetime(2024, 1, 2, 22, 0)
    rows = [
        (1, t, " aaa", D0, 1.0, 2.0, 1.0, 1.5, None, 10),
        (2, t + dt.timedelta(days=1), "AAA", D0, 1.0, 2.0, 1.0, 1.6, 1.55, 11),
        (2, t + dt.timedelta(days=1), "AAA", D0, 1.0, 2.0, 1.0, 1.6, 1.55, 11),
        (3, t + dt.timedelta(days=2), "AAA", D0, 1.0, 1.0, 2.0, 1.7, None, 12),
        (4, t + dt.timedelta(days=3), "AAA", D0, None, None, None, 0.0, None, None),
        (5, t, "BBB", D0, None, None, None, None, None, None),
        (6, t, "BBB", D0 + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, None, -1),
    ]
    raw = spark.createDataFrame(rows, PRICE_BARS)
    out = bars_src.ingest_bars(raw).collect()
    assert len(out) == 1 and out[0]["fetch_id"] == 2 and out[0]["close"] == 1.55 and out[0]["raw_close"] == 1.6
    reasons = sorted(r["reason"] for r in bars_src.rejected_bars(raw).collect())
    assert reasons == ["close_missing", "close_not_positive", "high_below_low", "volume_negative"]
    shuffled = bars_src.ingest_bars(raw.repartition(3).orderBy(F.rand(7))).collect()
    assert shuffled == out


def test_column_quantiles_match_numpy_without_long_rows(spark, monkeypatch):
    from tidemark.operators import quantiles

    # Intervals must be narrowed several times; half of the values of one column are equal.
    monkeypatch.setattr(quantiles, "BUCKETS", 8)
    monkeypatch.setattr(quantiles, "SMALL_INTERVAL", 20)
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=3000) ** 3, np.where(rng.random(3000) < 0.5, 7.0, rng.random(3000))
    rows = [(float(x), None if i % 3 == 0 else float(y), float("nan") if i else 2.0, None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    monkeypatch.setattr(F, "explode", None)
    got = {(r["column_name"], r["p"]): r["quantile"] for r in column_quantiles(df, ["a", "b", "c", "d"], probs).collect()}
    known = {"a": a, "b": b[np.arange(3000) % 3 != 0], "c": [2.0]}
    assert got == {(c, p): pytest.approx(np.quantile(x, p)) for c, x in known.items() for p in probs}


def test_exact_quantiles_match_pandas(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.standard_t(2, 5000), np.zeros(3000), [1e9, -1e9]])
    df = spark.createDataFrame([("x", float(v)) for v in vals] + [("y", 1.0)], "k string, v double")
    got = {(r["k"], r["p"]): r["quantile"] for r in exact_quantiles(df, "k", "v", [0.25, 0.5, 0.75]).collect()}
    for p in (0.25, 0.5, 0.75):
        assert got[("x", p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
        assert got[("y", p)] == 1.0


def test_splits_of_the_training_features_need_no_tables_of_their_own(spark, tmp_path):
    from tidemark.operators import splits
    from tidemark.plans.context import MarketData

    days = "explode(sequence(date'2020-01-01', date'2021-02-28')) day"
    bars = spark.range(3).selectExpr("concat('T', id) ticker", "id", days).selectExpr(
        "1L fetch_id", "timestamp'2022-01-01' fetched_at", "ticker", "day bar_date", *(f"100 + (datediff(day, date'2019-01-01') * (id + 7)) % {n} / 10D {c}" for c, n in (("open", 31), ("close", 37))),
        "120D high", "90D low", "cast(null as double) adj_close", "1000L + day(day) volume")
    bars.write.parquet(str(tmp_path / "price_bars.parquet"))
    series = "explode(array('DFF', 'VIXCLS', 'T10Y2Y', 'CPIAUCSL', 'UNRATE', 'GDP')) series_id"
    spark.range(1).selectExpr(series, "date'2019-12-01' obs_date", "2D value", "date'2019-12-02' vintage_date").write.parquet(str(tmp_path / "macro_observations.parquet"))
    md = MarketData(spark, str(tmp_path), stage_root=str(tmp_path / "stages"))
    stepwise = feat.training_features(feat.model_table(feat.price_metrics(md.bars), md.macro_daily))
    expected = splits.time_split(stepwise)
    assert expected.count() == md.training_split.count() > 300
    assert expected.exceptAll(md.training_split.select(expected.columns)).isEmpty()
    returns = splits.with_pooled_split(splits.return_rows(stepwise))
    assert returns.count() == md.return_split.count() > 300
    assert returns.exceptAll(md.return_split.select(returns.columns)).isEmpty()
    import os

    assert sorted(os.listdir(md.stage_dir)) == ["bars", "macro_daily", "training_rows"]


def test_leaderboard_computes_forecasts_once(spark):
    rng = np.random.default_rng(2)
    truth, base, other = rng.random(40) + 0.5, rng.random(40) + 0.5, rng.random(40) + 0.5
    rows = [(m, f"T{i % 2}", D0 + dt.timedelta(days=i), None if i == 7 else float(truth[i]), float(p[i]))
            for m, p in (("naive", base), ("other", other)) for i in range(40) if m == "other" or i != 11]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(rows, "model string, ticker string, bar_date date, y_true double, y_pred double")
    board = {r.model: r for r in ev.leaderboard(df.mapInArrow(counted, df.schema), "naive").collect()}
    assert read.value == len(rows)
    both = [i for i in range(40) if i not in (7, 11)]
    d = (truth[both] - other[both]) ** 2 - (truth[both] - base[both]) ** 2
    assert board["other"].dm_stat == pytest.approx(d.mean() / d.std() * math.sqrt(len(d)))
    assert board["other"].dm_p == pytest.approx(math.erfc(abs(board["other"].dm_stat) / math.sqrt(2)), abs=1e-6)
    assert (board["naive"].dm_stat, board["naive"].dm_p, board["naive"].n, board["other"].n) == (0.0, 1.0, 38, 39)
