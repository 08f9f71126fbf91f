"""Data-quality operators.  Findings are returned as rows so they can be stored and joined.

Each audit is one aggregate over its table (or a grouped count); statistics
needed in a second pass are a handful of scalars, never the data itself.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_ticker

ANALYSIS_CRITICAL = [
    "close",
    "volume",
    "return_pct",
    "realized_vol_20d",
    "eps",
    "pe_ratio",
    "debt_to_equity",
    "revenue",
    "fed_funds_rate",
    "cpi",
    "vix",
    "google_trends",
    "target_price",
    "target_vol",
]

SIGMA_COLUMNS = ["close", "volume", "return_pct", "realized_vol_20d", "revenue", "fed_funds_rate", "cpi", "vix"]

# Feature groups of the completeness audit and the columns each wants.
FEATURE_GROUPS = [
    ("Price", ["open", "high", "low", "close", "volume"]),
    ("Technical", ["return_pct", "realized_vol_20d", "ma_50", "ma_200"]),
    ("Fundamentals", ["eps", "revenue", "net_income", "debt_to_equity"]),
    ("Macro", ["fed_funds_rate", "cpi", "vix", "gdp"]),
    ("Sentiment", ["google_trends"]),
]


def _long(values: list[tuple[str, ...]], names: list[str]) -> str:
    """SQL ``stack`` expression turning ``values`` (tuples of SQL expressions) into rows."""
    rows = ", ".join(", ".join(v) for v in values)
    return f"stack({len(values)}, {rows}) as ({', '.join(names)})"


def _lit_name(c: str) -> str:
    return "'" + c.replace("'", "''") + "'"


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent (2 decimals) of every column, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    stacked = agg.selectExpr("_rows", _long([(_lit_name(c), f"_m{i}") for i, c in enumerate(cols)], ["column_name", "missing"]))
    return stacked.select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.round(F.try_divide(F.col("missing") * 100.0, F.col("_rows")), 2).alias("missing_pct"),
    )


def rows_with_nulls(df: DataFrame, cols: list[str] = ANALYSIS_CRITICAL) -> DataFrame:
    """Rows lacking any of ``cols``, all columns unchanged."""
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return df.filter(cond)


def duplicate_keys(raw_bars: DataFrame) -> DataFrame:
    """(ticker, day) keys landed more than once, with row counts and surplus rows."""
    g = raw_bars.groupBy(clean_ticker("ticker").alias("ticker"), "bar_date").agg(F.count(F.lit(1)).alias("row_count"))
    return g.filter(F.col("row_count") > 1).withColumn("surplus", F.col("row_count") - 1)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of fully identical rows (nulls equal, text exact), with the number of copies."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.filter(F.col("copies") >= 2)


def date_gaps(bars: DataFrame, threshold: int = 5) -> DataFrame:
    """Steps of more than ``threshold`` calendar days between consecutive bars of a ticker."""
    w = Window.partitionBy("ticker").orderBy("bar_date")
    steps = bars.select("ticker", "bar_date").withColumn("previous_date", F.lag("bar_date").over(w))
    steps = steps.withColumn("gap_days", F.datediff("bar_date", "previous_date").cast("int"))
    return steps.filter(F.col("gap_days") > threshold).select("ticker", "previous_date", "bar_date", "gap_days")


def sigma_outliers(df: DataFrame, cols: list[str] = SIGMA_COLUMNS, k: float = 3.0) -> DataFrame:
    """Pooled summary statistics per column and the count of values beyond ``k`` sample stds.

    Two passes: one aggregate for the statistics (a few scalars brought to the
    driver), then one aggregate counting values outside the bounds.
    """
    stats = df.agg(
        *[
            e
            for i, c in enumerate(cols)
            for e in (
                F.count(c).alias(f"n{i}"),
                F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                F.max(F.col(c).cast("double")).alias(f"hi{i}"),
                F.avg(c).alias(f"mean{i}"),
                F.stddev_samp(c).alias(f"std{i}"),
            )
        ]
    ).first()
    counts = []
    for i, c in enumerate(cols):
        mean, std = stats[f"mean{i}"], stats[f"std{i}"]
        if mean is None or std is None:
            counts.append(F.lit(0).cast("bigint").alias(f"o{i}"))
        else:
            x = F.col(c)
            counts.append(F.count_if((x < F.lit(mean - k * std)) | (x > F.lit(mean + k * std))).alias(f"o{i}"))
    out = df.agg(*counts)
    rows = []
    for i, c in enumerate(cols):
        if stats[f"n{i}"] == 0:
            continue
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(stats[f"n{i}"]).cast("bigint").alias("n"),
                F.lit(stats[f"lo{i}"]).cast("double").alias("min"),
                F.lit(stats[f"hi{i}"]).cast("double").alias("max"),
                F.lit(stats[f"mean{i}"]).cast("double").alias("mean"),
                F.lit(stats[f"std{i}"]).cast("double").alias("std"),
                F.col(f"o{i}").cast("bigint").alias("outliers"),
            )
        )
    kind = "array<struct<column_name:string,n:bigint,min:double,max:double,mean:double,std:double,outliers:bigint>>"
    return out.select(F.inline(F.array(*rows).cast(kind)))


def group_completeness(df: DataFrame, groups=FEATURE_GROUPS) -> DataFrame:
    """Per feature group: columns present, columns wanted, percent of rows complete in the present ones."""
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, cols) in enumerate(groups):
        have = [c for c in cols if c in present]
        cond = F.lit(True)
        for c in have:
            cond = cond & F.col(c).isNotNull()
        aggs.append(F.count_if(cond).alias(f"_c{i}"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("group_name"),
            F.lit(len([c for c in cols if c in present])).cast("int").alias("available"),
            F.lit(len(cols)).cast("int").alias("wanted"),
            F.try_divide(F.col(f"_c{i}") * 100.0, F.col("_rows")).alias("complete_pct"),
        )
        for i, (name, cols) in enumerate(groups)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def completeness_summary(df: DataFrame) -> DataFrame:
    """Number and percent of complete columns and complete rows, in one pass."""
    cols = df.columns
    all_present = F.lit(True)
    for c in cols:
        all_present = all_present & F.col(c).isNotNull()
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(all_present).alias("complete_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    complete_cols = sum((F.when(F.col(f"_m{i}") == 0, 1).otherwise(0) for i in range(len(cols))), F.lit(0))
    return agg.select(
        F.lit(len(cols)).cast("int").alias("total_columns"),
        complete_cols.cast("int").alias("complete_columns"),
        (complete_cols * 100.0 / len(cols)).alias("complete_columns_pct"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("complete_rows").cast("bigint").alias("complete_rows"),
        F.try_divide(F.col("complete_rows") * 100.0, F.col("total_rows")).alias("complete_rows_pct"),
    )


def ml_readiness(metrics: DataFrame, min_rows: int = 200, max_missing_target: float = 0.10) -> DataFrame:
    """Issues that make the metrics table unready for training, as (issue, subject, detail) rows."""
    key_cols = ["close", "return_pct", "realized_vol_20d"]
    agg = metrics.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("target_return_next").isNull()).alias("_t"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(key_cols)],
    )
    missing = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit("missing_values").alias("issue"), F.lit(c).alias("subject"), F.col(f"_m{i}").alias("detail")
                    )
                    for i, c in enumerate(key_cols)
                ],
                F.struct(
                    F.lit("targets_missing").alias("issue"),
                    F.lit("target_return_next").alias("subject"),
                    F.when(F.col("_t") > F.col("_rows") * max_missing_target, F.col("_t")).alias("detail"),
                ),
            )
        ).alias("r")
    ).select("r.*").filter((F.col("detail").isNotNull()) & (F.col("detail") > 0))
    short = (
        metrics.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("detail"))
        .filter(F.col("detail") < min_rows)
        .select(F.lit("short_series").alias("issue"), F.col("ticker").alias("subject"), "detail")
    )
    return missing.unionByName(short).select("issue", "subject", F.col("detail").cast("bigint").alias("detail"))


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row with ``duplicate_rows``: rows less distinct rows, nulls being equal.

    Copies are found among rows whose 64-bit hash occurs more than once, so a table without copies groups one number a
    row instead of whole rows.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    copies = hashed.join(repeated, "_hash", "left_semi").groupBy(*df.columns).agg((F.count("*") - 1).alias("_surplus"))
    return copies.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).alias("duplicate_rows"))


def sanity_check(model: DataFrame, universe: DataFrame, min_span_days: int = 14 * 365) -> DataFrame:
    """Pass or fail the model table on six checks, plus an overall verdict."""
    cols = model.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = model.agg(
        F.datediff(F.max("bar_date"), F.min("bar_date")).alias("span"),
        F.count_if(F.col("close") <= 0).alias("close_positive"),
        F.count_if(F.col("volume") < 0).alias("volume_non_negative"),
        F.count_if(any_null).alias("missing_values"),
    )
    surplus = surplus_copies(model)
    expected = universe.select("ticker").distinct().withColumn("_e", F.lit(1))
    found = model.select("ticker").distinct().withColumn("_f", F.lit(1))
    ticker_diff = expected.join(found, "ticker", "full").agg(
        F.count_if(F.col("_e").isNull() | F.col("_f").isNull()).alias("ticker_set")
    )
    # Three one-row aggregates: put them side by side through a constant key.
    one = F.lit(1).alias("_k")
    a = agg.select(one, "*")
    b = surplus.select(one, "*")
    c = ticker_diff.select(one, "*")
    facts = a.join(b, "_k").join(c, "_k")
    checks = [
        ("ticker_set", F.col("ticker_set"), F.col("ticker_set") == 0),
        ("span", F.col("span"), F.coalesce(F.col("span") >= min_span_days, F.lit(False))),
        ("close_positive", F.col("close_positive"), F.col("close_positive") == 0),
        ("volume_non_negative", F.col("volume_non_negative"), F.col("volume_non_negative") == 0),
        ("duplicate_rows", F.col("duplicate_rows"), F.col("duplicate_rows") == 0),
        ("missing_values", F.col("missing_values"), F.col("missing_values") == 0),
    ]
    failed = sum((F.when(p, 0).otherwise(1) for _, _, p in checks), F.lit(0))
    rows = [
        F.struct(F.lit(n).alias("check_name"), p.alias("passed"), d.cast("bigint").alias("detail")) for n, d, p in checks
    ] + [F.struct(F.lit("overall").alias("check_name"), (failed == 0).alias("passed"), failed.cast("bigint").alias("detail"))]
    return facts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-null count and same-type column count of every column."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    per_type: dict[str, int] = {}
    for _, _, t in fields:
        per_type[t] = per_type.get(t, 0) + 1
    agg = df.agg(*[F.count(F.col(n)).alias(f"_n{p}") for p, n, _ in fields])
    rows = [
        F.struct(
            F.lit(p).cast("int").alias("position"),
            F.lit(n).alias("column_name"),
            F.lit(t).alias("data_type"),
            F.col(f"_n{p}").cast("bigint").alias("non_null"),
            F.lit(per_type[t]).cast("int").alias("type_columns"),
        )
        for p, n, t in fields
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dataset_overview(df: DataFrame, date_col: str = "date", key: str = "ticker") -> DataFrame:
    """Rows, columns, date range, distinct series and distinct dates, in one row."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(key).cast("bigint").alias("tickers"),
        F.count_distinct(date_col).cast("bigint").alias("trading_days"),
    )


def series_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: bars, first and last date, and non-null counts of the price and volume fields."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        *[F.count(c).alias(f"{c}_count") for c in ["open", "high", "low", "close", "volume"]],
    )


AUDIT_CHECKS = ["exists", "readable", "non_empty", "key_columns", "duplicate_rows", "key_nulls"]


def table_contract_audit(spark: SparkSession, tables: dict[str, str], keys: dict[str, list[str]]) -> DataFrame:
    """Check each table against its contract and return one finding per (table, check).

    ``tables`` maps names to paths.  Each table is read with the columns that its
    files have, so an absent key column shows.  Checks, in order: exists, readable,
    non_empty, key_columns, duplicate_rows and key_nulls.  After a failed exists or
    readable check the later checks are skipped; a file that breaks off while it is
    read is not readable either.  Each table costs one aggregate pass plus one
    distinct count; only the resulting numbers reach the driver.
    """
    findings: list[tuple[str, str, str, int | None]] = []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, path in tables.items():
        p = jvm_path(path)
        exists = bool(p.getFileSystem(hconf).exists(p))
        findings.append((name, "exists", "pass" if exists else "fail", None))
        if not exists:
            findings += [(name, check, "skipped", None) for check in AUDIT_CHECKS[1:]]
            continue
        wanted = keys.get(name, [])
        try:
            df = spark.read.parquet(path)
            key_null = F.lit(False)
            for k in wanted:
                if k in df.columns:
                    key_null = key_null | F.col(k).isNull()
            rows, nulls = df.agg(F.count(F.lit(1)), F.count_if(key_null)).first()
            dups = rows - df.distinct().count()
        except (PySparkException, Py4JJavaError):
            findings.append((name, "readable", "fail", None))
            findings += [(name, check, "skipped", None) for check in AUDIT_CHECKS[2:]]
            continue
        findings += [
            (name, "readable", "pass", None),
            (name, "non_empty", "pass" if rows > 0 else "fail", None),
            (name, "key_columns", "pass" if set(wanted) <= set(df.columns) else "fail", None),
            (name, "duplicate_rows", "pass" if dups == 0 else "fail", dups),
            (name, "key_nulls", "warn" if nulls > 0 else "pass", nulls),
        ]
    return spark.createDataFrame(findings, "table_name string, check_name string, severity string, detail bigint")


def written_table_audit(df: DataFrame, name: str) -> DataFrame:
    """One row on a stored table: its size, tickers, dates, surplus copies of rows and rows with a null.

    ``passed`` asks for rows and for no copies; nulls are reported only.
    """
    day = next((c for c in ("bar_date", "date") if c in df.columns), None)
    any_null = F.greatest(*(F.col(c).isNull() for c in df.columns)) if len(df.columns) > 1 else F.col(df.columns[0]).isNull()
    size = df.agg(
        F.count("*").alias("row_count"),
        (F.count_distinct("ticker") if "ticker" in df.columns else F.lit(None).cast("bigint")).alias("ticker_count"),
        *(f(day).alias(n) if day else F.lit(None).cast("date").alias(n) for f, n in ((F.min, "first_date"), (F.max, "last_date"))),
        F.count_if(any_null).alias("rows_with_nulls"))
    surplus = surplus_copies(df)
    # Both sides are one row.
    return size.join(surplus, F.lit(True)).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"), "ticker_count",
        "first_date", "last_date", "duplicate_rows", "rows_with_nulls",
        ((F.col("row_count") > 0) & (F.col("duplicate_rows") == 0)).alias("passed"))


def feature_skew(training: DataFrame, serving: DataFrame, features: list[str]) -> DataFrame:
    """Compare features as computed for training and for serving on the same ticker and day, one row per feature.

    ``differing_share`` is the share of rows whose two values differ by more than a millionth of the larger one.  Rows that
    only one side has do not count.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("ticker", "bar_date", *(F.col(c).cast("double").alias(f"{prefix}_{c}") for c in features))

    both = side(training, "t").join(side(serving, "s"), ["ticker", "bar_date"])
    rows = []
    for name in features:
        t, s = F.col(f"t_{name}"), F.col(f"s_{name}")
        apart = F.abs(s - t)
        rows.append(F.struct(
            F.lit(name).alias("feature"), F.count("*").alias("n"), F.avg(t).alias("mean_training"), F.avg(s).alias("mean_serving"),
            F.stddev_samp(t).alias("std_training"), F.stddev_samp(s).alias("std_serving"),
            F.try_divide(F.stddev_samp(s), F.stddev_samp(t)).alias("std_ratio"), F.avg(apart).alias("mean_abs_diff"),
            F.avg((apart > 1e-6 * F.greatest(F.abs(s), F.abs(t))).cast("double")).alias("differing_share")))
    return both.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
