"""Helpers that compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from tidemark.sources.tables import SCHEMAS, table_path


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel=1e-9, abs_=1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    exp = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), exp[col].tolist())):
            a, b = _norm(a), _norm(b)
            if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
                a = None if a is None else pd.Timestamp(a)
                b = None if b is None else pd.Timestamp(b)
                if a is not None and a.tzinfo is not None:
                    a = a.tz_convert("UTC").tz_localize(None)
                if b is not None and b.tzinfo is not None:
                    b = b.tz_convert("UTC").tz_localize(None)
            assert _close(a, b, rel, abs_), f"{col} row {i}: spark={a!r} duckdb={b!r} keys={got.loc[i, keys].tolist()}"
