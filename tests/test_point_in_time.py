"""Values as they were known on a day, feature skew and wide downloads, on small hand-made tables."""

import datetime as dt
import json

import numpy as np
import pytest

from tidemark.operators.quality import feature_skew
from tidemark.sources.bars import bars_from_wide
from tidemark.sources.macro import MACRO_SERIES, published_macro
from tidemark.sources.payloads import published_fundamentals

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=int(n))


def test_macro_days_hold_what_was_published_by_then(spark):
    rng = np.random.default_rng(2)
    rows = {}
    for series, _ in MACRO_SERIES[:3]:
        for obs in range(0, 60, 4):
            for vintage in sorted(obs + rng.choice(25, 3, replace=False)):
                rows[series, obs, int(vintage)] = None if rng.random() < 0.3 else float(rng.integers(100))
    # A vintage can bear a date before its observation; it counts from the observation on.
    rows["DFF", 61, 58] = 7.0
    table = [(s, day(obs), value, day(vintage)) for (s, obs, vintage), value in rows.items()]
    schema = "series_id string, obs_date date, value double, vintage_date date"
    found = {row.date: row for row in published_macro(spark.createDataFrame(table + table[:5], schema), day(95)).collect()}
    for n in range(96):
        for series, column in MACRO_SERIES:
            latest = {}
            for (s, obs, vintage), value in sorted(rows.items()):
                if s == series and obs <= n and vintage <= n:
                    latest[obs] = value
            known = [obs for obs, value in latest.items() if value is not None]
            assert (found[day(n)][column] if day(n) in found else None) == (latest[max(known)] if known else None)
    early = [row for row in table if row[3] <= day(30)]
    for row in published_macro(spark.createDataFrame(early, schema), day(30)).where(f"date <= '{day(30)}'").collect():
        assert row == found[row.date]


def test_quarters_show_from_their_report_on(spark):
    # Made-up replies: the second quarter is reported late, the third one before it, the fourth one without a date.
    earnings = [("2024-12-31", "None", "4"), ("2024-09-30", "2024-10-20", "3"), ("2024-06-30", "2024-11-05", "2"),
                ("2024-03-31", "2024-04-20", "1"), ("2024-03-31", "2024-04-01", "9")]
    bodies = {
        "EARNINGS": {"quarterlyEarnings": [dict(zip(("fiscalDateEnding", "reportedDate", "reportedEPS"), x, strict=True)) for x in earnings]},
        "INCOME_STATEMENT": {"quarterlyReports": [{"fiscalDateEnding": "2024-09-30", "totalRevenue": "30", "netIncome": "None"}]},
        "BALANCE_SHEET": {"quarterlyReports": []}}
    rows = [(i, "abc", feed, dt.datetime(2025, 1, 1), json.dumps(body)) for i, (feed, body) in enumerate(bodies.items())]
    payloads = spark.createDataFrame(rows, "payload_id bigint, request string, feed string, requested_at timestamp, payload string")
    found = published_fundamentals(payloads).orderBy("published").collect()
    assert [(r.ticker, str(r.published), str(r.fiscal_date), r.reported_eps, r.revenue, r.net_income) for r in found] == [
        ("ABC", "2024-04-20", "2024-03-31", 1.0, None, None), ("ABC", "2024-10-20", "2024-09-30", 3.0, 30.0, None)]


def test_skew_tells_equal_from_differing_features(spark):
    schema = "ticker string, bar_date date, a double, b double, volume bigint"
    training = spark.createDataFrame([("A", day(0), 1.0, 2.0, 5), ("A", day(1), 3.0, 4.0, 6), ("B", day(0), 9.0, 9.0, 9)], schema)
    serving = spark.createDataFrame([("A", day(0), 1.0 + 1e-9, 2.0, 5), ("A", day(1), 3.0, 8.0, 6), ("C", day(0), 9.0, 9.0, 9)], schema)
    a, b, volume = feature_skew(training, serving, ["a", "b", "volume"]).collect()
    assert (a.feature, a.n, a.differing_share) == ("a", 2, 0.0) and volume.differing_share == 0.0
    assert (b.mean_training, b.mean_serving, b.mean_abs_diff, b.differing_share) == (3.0, 5.0, 2.0, 0.5)
    assert b.std_ratio == pytest.approx(3.0)
    (none,) = feature_skew(training, serving.where("ticker = 'C'"), ["a"]).collect()
    assert none.n == 0 and none[2:] == (None,) * 7


def test_wide_downloads_become_bars(spark):
    first = spark.createDataFrame(
        [(day(0), "1.25", "2", "x", "12345678901", "7.5", "note"), (day(1), None, "2", "1", "5", "", "")],
        "date date, `close|^A.B C` string, `high|^A.B C` string, `low|^A.B C` string, `volume|^A.B C` string, `close|D` string, comment string")
    second = spark.createDataFrame([(day(0), "abc", "1"), (day(1), "3", "10.0")], "date date, `close|E` string, `volume|E` string")
    found = sorted(bars_from_wide([first, second]).collect())
    assert [tuple(row) for row in found] == [
        ("D", day(0), None, None, None, 7.5, None), ("E", day(1), None, None, None, 3.0, 10), ("^A.B C", day(0), None, 2.0, None, 1.25, 12345678901)]
