"""Table audit on damaged tables, forecasts of short series, and statistics over all tickers."""

import datetime as dt
import os

import numpy as np
import pytest

from tidemark.operators import quality


def test_audit_finds_absent_columns_copies_and_corrupt_files(spark, tmp_out):
    paths = {name: os.path.join(tmp_out, name) for name in ("good", "no_key", "corrupt", "absent")}
    spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k int, v string").write.parquet(paths["good"])
    spark.createDataFrame([("a",)], "v string").write.parquet(paths["no_key"])
    os.mkdir(paths["corrupt"])
    with open(os.path.join(paths["corrupt"], "part-0.parquet"), "wb") as f:
        f.write(b"made up for the test: not a Parquet file")
    found = quality.table_contract_audit(spark, paths, dict.fromkeys(paths, ["k"])).collect()
    by_table = {name: [(x.severity, x.detail) for x in found if x.table_name == name] for name in paths}
    ok, skipped = ("pass", None), ("skipped", None)
    assert [x.check_name for x in found[:6]] == quality.AUDIT_CHECKS
    assert by_table["good"] == [ok, ok, ok, ok, ("fail", 1), ("warn", 1)]
    assert by_table["no_key"] == [ok, ok, ok, ("fail", None), ("pass", 0), ("pass", 0)]
    assert by_table["corrupt"] == [ok, ("fail", None), *[skipped] * 4]
    assert by_table["absent"] == [("fail", None), *[skipped] * 5]
