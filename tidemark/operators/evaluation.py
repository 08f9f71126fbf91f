"""Scores of long prediction tables ``(model, ticker, bar_date, y_true, y_pred)``.

Every measure is an aggregate keyed by a ``by`` list (model, or model and
ticker), so one job scores every model.  Pooled rank statistics rank distinct
values in value-range buckets rather than ordering the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import two_sided_normal_p

SQRT_252 = math.sqrt(252.0)
QLIKE_FLOOR = 1e-10


def scored_rows(pred: DataFrame) -> DataFrame:
    return pred.filter(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())


def error_measures(pred: DataFrame, by: list[str], change: bool = True, others: tuple[Column, ...] = ()) -> DataFrame:
    """n, rmse, mae, qlike, r2 and (optionally) change accuracy and other aggregates per ``by`` group.

    Change accuracy compares, within each ticker in date order (its first row
    skipped), whether truth rose with whether the forecast was above the
    previous truth, in percent.
    """
    rows = scored_rows(pred)
    y, p = F.col("y_true"), F.col("y_pred")
    if change:
        w = Window.partitionBy(*sorted(set(by) | {"ticker"})).orderBy("bar_date")
        prev = F.lag("y_true").over(w)
        rows = rows.withColumn("_hit", F.when(prev.isNotNull(), ((y > prev) == (p > prev)).cast("double")))
    q = F.greatest(y, F.lit(QLIKE_FLOOR)) / F.greatest(p, F.lit(QLIKE_FLOOR))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(q - F.log(q) - 1).alias("qlike"),
        (1 - F.try_divide(F.avg(F.pow(y - p, 2)), F.var_pop(y))).alias("r2"),
    ]
    if change:
        aggs.append((F.avg("_hit") * 100).alias("change_accuracy"))
    out = rows.groupBy(*by).agg(*aggs, *others)
    return out.withColumn("r2", F.when(F.col("r2").isNotNull(), F.col("r2")))


def _dm_moments(d: Column) -> tuple[Column, ...]:
    """Number, mean and population deviation of loss differences."""
    return F.count(d).alias("_dn"), F.avg(d).alias("_dmean"), F.stddev_pop(d).alias("_dsd")


def _with_dm(g: DataFrame) -> DataFrame:
    """Diebold-Mariano statistic and p-value from these moments; null without any difference."""
    stat = F.when(F.col("_dsd") > 0, F.col("_dmean") / (F.col("_dsd") / F.sqrt(F.col("_dn")))).when(F.col("_dn") > 0, F.lit(0.0))
    p = F.when(F.col("_dsd") > 0, two_sided_normal_p(F.col("dm_stat"))).when(F.col("_dn") > 0, F.lit(1.0))
    return g.withColumn("dm_stat", stat).withColumn("dm_p", p)


def _dm_tests(pairs: DataFrame, by: list[str], powers) -> DataFrame:
    """Diebold-Mariano statistics from rows holding ``y_true``, ``pa`` and ``pb``."""
    j = pairs.filter(F.col("y_true").isNotNull() & F.col("pa").isNotNull() & F.col("pb").isNotNull())
    diffs = j.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(pw).alias("power"),
                        (F.pow(F.abs(F.col("y_true") - F.col("pa")), pw) - F.pow(F.abs(F.col("y_true") - F.col("pb")), pw)).alias("d"),
                    )
                    for pw in powers
                ]
            )
        ).alias("e"),
    ).select(*by, "e.power", "e.d")
    g = diffs.groupBy(*by, "power").agg(*_dm_moments(F.col("d"))).where("_dn > 0")
    return _with_dm(g).select(
        *by, F.col("power").cast("int").alias("power"), F.col("_dn").alias("n"), F.col("_dmean").alias("mean_diff"), F.col("dm_stat").alias("stat"),
        F.col("dm_p").alias("p_value"),
    )


def diebold_mariano(a: DataFrame, b: DataFrame, powers=(1, 2)) -> DataFrame:
    """Diebold-Mariano comparison of forecasts ``a`` and ``b`` joined on (ticker, bar_date).

    d = |y - p_a|^power - |y - p_b|^power; stat = mean(d) / (pop std(d) / sqrt(n));
    two-sided normal p-value; stat 0 and p 1 when the std is 0.  No
    autocorrelation correction.  Rows lacking either forecast or the truth are skipped.
    """
    left = a.select("ticker", "bar_date", "y_true", F.col("y_pred").alias("pa"))
    right = b.select("ticker", "bar_date", F.col("y_pred").alias("pb"))
    return _dm_tests(left.join(right, ["ticker", "bar_date"]), [], powers)


def sharpe(s, periods: int = 252):
    """Aggregate: mean / population std * sqrt(periods), 0 when the std is 0."""
    s = F.col(s) if isinstance(s, str) else s
    sd = F.stddev_pop(s)
    return F.when(sd > 0, F.avg(s) / sd * math.sqrt(periods)).otherwise(F.lit(0.0))


def strategy_returns(pred: DataFrame) -> DataFrame:
    """Long-or-flat strategy: earn the realised return when the forecast is positive, else 0."""
    return pred.withColumn("s", F.when(F.col("y_pred") > 0, F.col("y_true")).otherwise(F.lit(0.0)))


def strategy_sharpe(pred: DataFrame) -> DataFrame:
    """Per (model, ticker): rows, days long, mean strategy return and its annualised Sharpe ratio."""
    s = strategy_returns(scored_rows(pred))
    return s.groupBy("model", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y_pred") > 0).alias("days_long"),
        F.avg("s").alias("mean_return"),
        sharpe("s").alias("sharpe"),
    )


def _pearson(x: str, y: str):
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def group_rank_ic(pred: DataFrame, by: list[str]) -> DataFrame:
    """Spearman correlation of truth and forecast within each ``by`` group (bounded groups).

    Ties share the mean of the ranks they span.
    """
    rows = scored_rows(pred)
    def avg_rank(c):
        w = Window.partitionBy(*by).orderBy(c)
        ties = F.count(F.lit(1)).over(Window.partitionBy(*by, c))
        return F.rank().over(w) + (ties - 1) / 2.0
    ranked = rows.withColumn("_ry", avg_rank("y_true")).withColumn("_rp", avg_rank("y_pred"))
    return ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _pearson("_ry", "_rp").alias("ic"))


def pooled_average_ranks(df: DataFrame, by: list[str], col: str, out: str, buckets: int = 256) -> DataFrame:
    """Average ranks (1-based, ties averaged) of ``col`` within each ``by`` group, at any size.

    Distinct values are counted first, so repeated values collapse; the
    distinct values are split into value-range buckets by approximate
    quantiles, ranked inside their bucket, and offset by the counts of the
    lower buckets.  No task orders a whole group.
    """
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    key = F.concat_ws("\u0001", *[F.col(b).cast("string") for b in by]) if by else F.lit("")
    splits_rows = counts.groupBy(key.alias("_g")).agg(F.percentile_approx(col, probs, 10000).alias("_q")).collect()
    splits = sorted({float(v) for r in splits_rows for v in (r["_q"] or []) if v is not None})
    edges = [-float("inf")] + splits + [float("inf")]
    bucketed = Bucketizer(splits=edges, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(
        counts.withColumn("_v", F.col(col).cast("double"))
    )
    inner = Window.partitionBy(*by, "_b").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_below_in", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt"))
    # At most ``buckets`` rows per group.
    ow = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(ow), F.lit(0))).select(*by, "_b", "_off")
    ranked = bucketed.join(offsets, by + ["_b"]).select(
        *by, col, (F.col("_off") + F.col("_below_in") + (F.col("_c") + 1) / 2.0).alias(out)
    )
    return df.join(ranked, by + [col], "left")


def pooled_rank_ic(pred: DataFrame, by: list[str]) -> DataFrame:
    """Spearman correlation of truth and forecast per ``by`` group of any size."""
    rows = scored_rows(pred)
    ranked = pooled_average_ranks(rows, by, "y_true", "_ry")
    ranked = pooled_average_ranks(ranked, by, "y_pred", "_rp")
    return ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), _pearson("_ry", "_rp").alias("ic"))


def direction_report(pred: DataFrame, by: list[str] = ["model"]) -> DataFrame:
    """Precision, recall, F1 and support for Up and Down/Flat, with accuracy and means per model."""
    rows = scored_rows(pred)
    up_t, up_p = F.col("y_true") > 0, F.col("y_pred") > 0
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(up_t & up_p).alias("tp"),
        F.count_if(~up_t & up_p).alias("fp"),
        F.count_if(up_t & ~up_p).alias("fn"),
        F.count_if(~up_t & ~up_p).alias("tn"),
    )

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ["tp", "fp", "fn", "tn", "n"])
    up_prec, up_rec = safe(tp, tp + fp), safe(tp, tp + fn)
    dn_prec, dn_rec = safe(tn, tn + fn), safe(tn, tn + fp)
    up_f1, dn_f1 = f1(up_prec, up_rec), f1(dn_prec, dn_rec)
    sup_up, sup_dn = tp + fn, tn + fp
    common = [
        safe(tp + tn, n).alias("accuracy"),
        ((up_f1 + dn_f1) / 2).alias("macro_f1"),
        safe(up_f1 * sup_up + dn_f1 * sup_dn, n).alias("weighted_f1"),
        safe(sup_up, n).alias("actual_up_share"),
        safe(tp + fp, n).alias("predicted_up_share"),
    ]
    labels = F.array(
        F.struct(F.lit("Up").alias("label"), up_prec.alias("precision"), up_rec.alias("recall"), up_f1.alias("f1"), sup_up.cast("bigint").alias("support")),
        F.struct(F.lit("Down/Flat").alias("label"), dn_prec.alias("precision"), dn_rec.alias("recall"), dn_f1.alias("f1"), sup_dn.cast("bigint").alias("support")),
    )
    out = g.select(*by, F.explode(labels).alias("l"), *common)
    return out.select(*by, "l.label", "l.precision", "l.recall", "l.f1", "l.support",
                      "accuracy", "macro_f1", "weighted_f1", "actual_up_share", "predicted_up_share")


def leaderboard(pred: DataFrame, baseline: str, task_col: str | None = None, change: bool = True) -> DataFrame:
    """One score row per model with a squared-loss Diebold-Mariano test against ``baseline``.

    ``winner`` marks the highest r2 (within each task), ties to the lower model name.
    """
    task = [task_col] if task_col else []
    # Forecasts move once: each ticker's rows of all models come together, and every measure follows there.
    day = Window.partitionBy(*task, "ticker", "bar_date")
    rows = pred.repartition("ticker").withColumn("_base", F.max(F.when(F.col("model") == baseline, F.col("y_pred"))).over(day))
    y, loss = F.col("y_true"), F.pow(F.col("y_true") - F.col("y_pred"), 2)
    gain = F.when(F.col("ticker").isNotNull() & F.col("bar_date").isNotNull(), loss - F.pow(y - F.col("_base"), 2))
    scores = error_measures(rows, [*task, "model"], change=change, others=_dm_moments(gain))
    out = _with_dm(scores).drop("_dn", "_dmean", "_dsd")
    # One row per model: a small window.
    part = Window.partitionBy(task_col) if task_col else Window.partitionBy()
    order = part.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    return out.withColumn("winner", F.row_number().over(order) == 1)
