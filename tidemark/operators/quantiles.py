"""Exact quantiles of large pooled columns without gathering a column into one task.

``percentile`` holds every value of its group in one aggregation buffer, which
is fine for bounded groups (a ticker's month) but not for a column pooled over
all series.  :func:`exact_quantiles` instead narrows, for every wanted rank, a
value interval that contains it: each pass counts the values of every live
interval in 1,024 equal-width buckets (one distributed aggregate), keeps the
bucket holding the rank, and stops once an interval holds few enough values to
sort in one task or collapses to a single value.  Only interval bounds and
bucket counts reach the driver.  Quantiles interpolate linearly between the
sorted values at 0-based position ``p * (n - 1)``.

:func:`column_quantiles` does the same for whole columns of a wide table.  It
never turns them into long rows: a task sorts each column of a batch and reads
all bucket counts off it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1024
SMALL_INTERVAL = 20_000
MAX_PASSES = 12


def _rank_targets(stats, probs):
    """Ranks (0-based) needed per group for the requested probabilities."""
    targets = {}
    for row in stats:
        g, n = row["g"], row["n"]
        if n == 0:
            continue
        for p in probs:
            pos = p * (n - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                targets[(g, k)] = {"lo": row["lo"], "hi": row["hi"], "below": 0, "value": None}
    return targets


def _narrowed(stats: list, probs: list[float], count: Callable, pick: Callable) -> list[tuple[str, float, float]]:
    """``(group, p, quantile)`` from the size and range of each group.

    ``count`` takes intervals ``(group, rank, lo, hi)`` and gives for each (group, rank) its buckets with values, as
    ``(bucket, values, smallest, largest)``; ``pick`` gives the sorted values of intervals that hold few.
    """
    targets = _rank_targets(stats, probs)
    for _ in range(MAX_PASSES):
        for t in targets.values():
            if t["value"] is None and t["lo"] == t["hi"]:
                t["value"] = t["lo"]
        live = {key: t for key, t in targets.items() if t["value"] is None}
        if not live:
            break
        found = count([(*key, t["lo"], t["hi"]) for key, t in live.items()])
        small = []
        for key, t in live.items():
            rank = key[1] - t["below"]
            acc = 0
            for _, c, smallest, largest in sorted(found.get(key, [])):
                if acc + c > rank:
                    t["below"] += acc
                    t["lo"], t["hi"] = smallest, largest
                    if smallest == largest:
                        t["value"] = smallest
                    elif c <= SMALL_INTERVAL:
                        small.append(key)
                    break
                acc += c
        if small:
            values = pick([(*key, targets[key]["lo"], targets[key]["hi"]) for key in small])
            for key in small:
                targets[key]["value"] = float(values[key][key[1] - targets[key]["below"]])
    rows = []
    for row in stats:
        if row["n"] == 0:
            continue
        for p in probs:
            pos = p * (row["n"] - 1)
            lo_k, hi_k = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = targets[(row["g"], lo_k)]["value"], targets[(row["g"], hi_k)]["value"]
            rows.append((row["g"], float(p), v_lo + (v_hi - v_lo) * (pos - lo_k)))
    return rows


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per ``group_col``.

    Returns ``(group_col, p, quantile)`` with one row per group with values
    and probability.  Nulls are ignored.
    """
    spark: SparkSession = long_df.sparkSession
    data = long_df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    stats = data.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()

    def inside(intervals: list) -> DataFrame:
        spec = spark.createDataFrame(intervals, "g string, k long, lo double, hi double")
        return data.join(F.broadcast(spec), "g").filter((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))

    def count(intervals: list) -> dict:
        width = (F.col("hi") - F.col("lo")) / BUCKETS
        bucket = F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(BUCKETS - 1)).cast("int")
        found: dict = {}
        for r in inside(intervals).groupBy("g", "k", bucket.alias("b")).agg(
                F.count(F.lit(1)).alias("c"), F.min("x").alias("bmin"), F.max("x").alias("bmax")).collect():
            found.setdefault((r["g"], r["k"]), []).append((r["b"], r["c"], r["bmin"], r["bmax"]))
        return found

    def pick(intervals: list) -> dict:
        rows = inside(intervals).groupBy("g", "k").agg(F.array_sort(F.collect_list("x")).alias("xs")).collect()
        return {(r["g"], r["k"]): r["xs"] for r in rows}

    return spark.createDataFrame(_narrowed(stats, probs, count, pick), f"{group_col} string, p double, quantile double")


def _sorted_values(batch: pa.RecordBatch, column: int) -> np.ndarray:
    values = batch.column(column).drop_null().to_numpy(zero_copy_only=False)
    return np.sort(values[~np.isnan(values)])


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], name: str = "column_name") -> DataFrame:
    """Exact linear-interpolation quantiles of numeric columns, as ``(name, p, quantile)``; nulls are ignored."""
    spark: SparkSession = df.sparkSession
    data = df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))

    def places(intervals: list) -> tuple[list, dict]:
        """Each interval once, by number of its column, and the place of every (column, rank) among them."""
        own = {(g, k): (columns.index(g), lo, hi) for g, k, lo, hi in intervals}
        distinct = sorted(set(own.values()))
        return distinct, {key: distinct.index(interval) for key, interval in own.items()}

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in range(len(columns)):
                x = _sorted_values(batch, column)
                if len(x):
                    yield pa.RecordBatch.from_pydict({"i": [column], "n": [len(x)], "lo": [x[0]], "hi": [x[-1]]})

    def count(intervals: list) -> dict:
        distinct, place = places(intervals)

        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(distinct), BUCKETS), dtype=np.int64)
            smallest, largest = np.full(total.shape, np.inf), np.full(total.shape, -np.inf)
            for batch in batches:
                values = {column: _sorted_values(batch, column) for column in {column for column, _, _ in distinct}}
                for i, (column, lo, hi) in enumerate(distinct):
                    x = values[column]
                    cuts = np.append(np.searchsorted(x, lo + (hi - lo) / BUCKETS * np.arange(BUCKETS)), np.searchsorted(x, hi, side="right"))
                    full = np.flatnonzero(cuts[1:] > cuts[:-1])
                    total[i, full] += cuts[full + 1] - cuts[full]
                    smallest[i, full] = np.minimum(smallest[i, full], x[cuts[full]])
                    largest[i, full] = np.maximum(largest[i, full], x[cuts[full + 1] - 1])
            i, b = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"i": i, "b": b, "n": total[i, b], "lo": smallest[i, b], "hi": largest[i, b]})

        found: dict = {}
        parts = data.mapInArrow(buckets, "i bigint, b bigint, n bigint, lo double, hi double")
        for r in parts.groupBy("i", "b").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect():
            found.setdefault(r["i"], []).append((r["b"], r["n"], r["lo"], r["hi"]))
        return {key: found[i] for key, i in place.items()}

    def pick(intervals: list) -> dict:
        distinct, place = places(intervals)

        def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = {column: _sorted_values(batch, column) for column in {column for column, _, _ in distinct}}
                for i, (column, lo, hi) in enumerate(distinct):
                    x = values[column]
                    x = x[np.searchsorted(x, lo) : np.searchsorted(x, hi, side="right")]
                    yield pa.RecordBatch.from_pydict({"i": np.full(len(x), i), "x": x})

        found = data.mapInArrow(inside, "i bigint, x double").toArrow()
        owner, values = found["i"].to_numpy(), found["x"].to_numpy()
        return {key: np.sort(values[owner == i]) for key, i in place.items()}

    sizes = data.mapInArrow(ranges, "i bigint, n bigint, lo double, hi double").groupBy("i").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()
    stats = [{"g": columns[r["i"]], "n": r["n"], "lo": r["lo"], "hi": r["hi"]} for r in sorted(sizes)]
    return spark.createDataFrame(_narrowed(stats, probs, count, pick), f"{name} string, p double, quantile double")
