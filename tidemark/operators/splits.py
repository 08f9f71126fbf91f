"""Chronological splits, time folds, scaling and encodings for model training.

Splits cut between whole dates: per-date row counts (bounded by the trading
calendar) are accumulated in date order, and the resulting cut is applied to
the rows by date, so no window ever orders the whole panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import FEATURE_COLUMNS
from tidemark.operators.quantiles import column_quantiles
from tidemark.operators.ranks import spread_rank
from tidemark.operators.windows import rolling_mean, series_window


def _date_counts(df: DataFrame, date_col: str = "bar_date") -> DataFrame:
    """Rows per date with the count of rows on earlier dates (``before``) and up to the date (``upto``)."""
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_c"))
    # One row per trading date, bounded by the calendar; this window is small.
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.withColumn("upto", F.sum("_c").over(w)).withColumn("before", F.col("upto") - F.col("_c"))


def pooled_cut_date(df: DataFrame, ratio: float = 0.8, date_col: str = "bar_date"):
    """Greatest date D with at most ``floor(ratio * n)`` rows dated on or before it (None if none)."""
    # One row per trading date reaches the driver.
    counts = sorted(df.where(F.col(date_col).isNotNull()).groupBy(date_col).count().collect())
    limit, upto, cut = int(ratio * sum(n for _, n in counts)), 0, None
    for day, n in counts:
        upto += n
        if upto > limit:
            break
        cut = day
    return cut


def pooled_split_column(df: DataFrame, ratio: float = 0.8, date_col: str = "bar_date"):
    """'train' for rows dated on or before the pooled cut date, else 'test'."""
    cut = pooled_cut_date(df, ratio, date_col)
    if cut is None:
        return F.lit("test")
    return F.when(F.col(date_col) <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def time_split(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Chronological 80/20 split, pooled over tickers and per ticker, cutting between whole dates."""
    w = series_window()
    n_t = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    per_ticker = F.when(F.row_number().over(w) <= F.floor(n_t * ratio), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("pooled_split", pooled_split_column(df, ratio)).withColumn("ticker_split", per_ticker)


def with_pooled_split(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    return df.withColumn("pooled_split", pooled_split_column(df, ratio))


def time_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds over the training rows, each testing a later block of whole dates.

    With n rows and size = n // (k + 1), fold i tests rows whose count of
    earlier-dated rows lies in [b_i, b_(i+1)) and trains on rows with fewer,
    where b_i = n - (k - i + 1) * size and b_(k+1) = n.
    """
    n = train.count()
    size = n // (k + 1)
    bounds = [n - (k - i + 1) * size for i in range(1, k + 1)] + [n]
    counts = _date_counts(train)
    roles = []
    for i in range(1, k + 1):
        lo, hi = bounds[i - 1], bounds[i]
        role = F.when((F.col("before") >= lo) & (F.col("before") < hi), F.lit("test")).when(F.col("before") < lo, F.lit("train"))
        roles.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    date_roles = counts.select("bar_date", F.explode(F.array(*roles)).alias("f")).select(
        "bar_date", "f.fold", "f.role"
    ).filter(F.col("role").isNotNull())
    # One row per (trading date, fold): bounded by the calendar.
    return train.select("ticker", "bar_date").join(F.broadcast(date_roles), "bar_date").select(
        F.col("fold").cast("int").alias("fold"), "ticker", "bar_date", "role"
    )


def fold_frames(rows: DataFrame, folds: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one fold."""
    f = folds.filter(F.col("fold") == fold)
    train = rows.join(f.filter(F.col("role") == "train").select("ticker", "bar_date"), ["ticker", "bar_date"], "left_semi")
    test = rows.join(f.filter(F.col("role") == "test").select("ticker", "bar_date"), ["ticker", "bar_date"], "left_semi")
    return train, test


def robust_stats(train: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: exact median, q25, q75 of the training rows and iqr (0 taken as 1)."""
    q = column_quantiles(train, features, [0.25, 0.5, 0.75], "feature")
    wide = q.groupBy("feature").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile")).toDF("feature", "q25", "median", "q75")
    iqr = F.col("q75") - F.col("q25")
    return wide.select("feature", "median", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def robust_scale_long(rows: DataFrame, stats: DataFrame, features: list[str]) -> DataFrame:
    """One row per (ticker, bar_date, feature) with value, scaled value, median and iqr."""
    long = rows.select(
        "ticker", "bar_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("e"),
    ).select("ticker", "bar_date", "e.*")
    # One row per feature.
    joined = long.join(F.broadcast(stats), "feature")
    return joined.select(
        "ticker", "bar_date", "feature", "value", ((F.col("value") - F.col("median")) / F.col("iqr")).alias("scaled"), "median", "iqr"
    )


def robust_scale_wide(rows: DataFrame, stats_rows: list, features: list[str]) -> DataFrame:
    """Replace each feature by ``(x - median) / iqr`` using collected per-feature statistics."""
    st = {r["feature"]: (r["median"], r["iqr"]) for r in stats_rows}
    return rows.withColumns({c: (F.col(c).cast("double") - F.lit(st[c][0])) / F.lit(st[c][1]) for c in features})


def ticker_categories(train: DataFrame) -> DataFrame:
    """Kept ticker categories of the training rows: sorted, first dropped, numbered 1..size."""
    ranked = spread_rank(train.select("ticker").distinct(), [], "ticker", "_r")
    return ranked.where("_r > 1").select("ticker", (F.col("_r") - 1).alias("category_index"))


def ticker_one_hot(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Category index of each row's ticker among the kept training categories, and their count."""
    cats = ticker_categories(train)
    size = cats.count()
    joined = rows.select("ticker", "bar_date").join(F.broadcast(cats) if size <= 1_000_000 else cats, "ticker", "left")
    return joined.select("ticker", "bar_date", "category_index", F.lit(size).cast("int").alias("size"))


def with_return_mean(training: DataFrame) -> DataFrame:
    """``return_ma_20``, the 20-row mean of the lag-1 return; null until a series has 20 rows."""
    return training.withColumn("return_ma_20", rolling_mean("return_pct_lag_1", series_window(), 20))


def return_rows(training: DataFrame) -> DataFrame:
    """Rows usable by the return models: ``return_ma_20`` (20-row mean of the lag-1 return) is defined."""
    return with_return_mean(training).filter(F.col("return_ma_20").isNotNull())


def sequences(rows: DataFrame, features: list[str] = FEATURE_COLUMNS, steps: int = 10,
              label: str = "target_vol_next", split_col: str = "pooled_split") -> DataFrame:
    """Samples of ``steps`` consecutive feature vectors before each labelled row, per ticker and split.

    Splits are chronological: within a ticker the rows of a split follow one another.  So the order by date, in which
    the features were computed, serves here too.
    """
    w = series_window()
    vec = F.array(*[F.col(c).cast("double") for c in features])
    own = rows.select("ticker", F.col(split_col).alias("split"), "bar_date", F.col(label).alias("label"), vec.alias("_vec"))
    hist = F.array(*[F.lag("_vec", back).over(w) for back in range(steps, 0, -1)])
    out = own.select("ticker", "split", "bar_date", hist.alias("steps"), "label", F.lag("split", steps).over(w).alias("_begin"))
    return out.where(F.col("_begin") == F.col("split")).drop("_begin")
