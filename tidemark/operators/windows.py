"""Per-series window helpers.

A panel is a long table keyed by (series, date).  Every window here is
partitioned by the series key, so a task holds at most one series at a time;
after bar ingest a series has at most one row per trading day, which bounds the
work of one window partition whatever the total data size.  Frames count rows,
not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES_KEY = "ticker"
TIME_KEY = "bar_date"
#: Rows of the short frame from which the sums of long frames are put together.
BLOCK_ROWS = 10


def series_window(key: str = SERIES_KEY, order: str = TIME_KEY) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def rolling(fn, x, w: WindowSpec, n: int, min_periods: int | None = None) -> Column:
    """``fn(x)`` over the trailing ``n`` rows, null unless ``min_periods`` values are present.

    ``min_periods`` defaults to ``n`` (a full window of non-null values).
    """
    x = F.col(x) if isinstance(x, str) else x
    frame = trailing(w, n)
    need = n if min_periods is None else min_periods
    return F.when(F.count(x).over(frame) >= need, fn(x).over(frame))


def rolling_mean(x, w: WindowSpec, n: int, min_periods: int | None = None) -> Column:
    return rolling(F.avg, x, w, n, min_periods)


def with_long_means(rows: DataFrame, means: dict[str, tuple[str, int, int]], w: WindowSpec) -> DataFrame:
    """Add rolling means, given as ``name: (column, n, min_periods)`` with ``n`` a multiple of ``BLOCK_ROWS``.

    They equal :func:`rolling_mean`, but a frame is not read again for every row: its sum is that of a few shorter frames that
    follow one another.  Nothing is ever subtracted, so no rounding or missing value outlives its frame.
    """
    def part(column: str, n: int, what: str) -> str:
        return f"_{what}_{column}_{n}"

    frame = trailing(w, BLOCK_ROWS)
    wanted = sorted({(n, column) for column, n, _ in means.values()})
    sizes = {column: [BLOCK_ROWS] for _, column in wanted}
    temporary = {}
    for column in sizes:
        temporary[part(column, BLOCK_ROWS, "sum")] = F.coalesce(F.sum(F.col(column).cast("double")).over(frame), F.lit(0.0))
        temporary[part(column, BLOCK_ROWS, "count")] = F.count(column).over(frame)
    out, added = rows.withColumns(temporary), list(temporary)
    for n, column in wanted:
        if n in sizes[column]:
            continue
        size = max(m for m in sizes[column] if n % m == 0)
        longer = {}
        for what, nothing in (("sum", 0.0), ("count", 0)):
            short = part(column, size, what)
            longer[part(column, n, what)] = sum((F.lag(short, back, nothing).over(w) for back in range(size, n, size)), F.col(short))
        out, added = out.withColumns(longer), added + list(longer)
        sizes[column].append(n)
    return out.withColumns({
        name: F.when(F.col(part(column, n, "count")) >= least, F.col(part(column, n, "sum")) / F.col(part(column, n, "count")))
        for name, (column, n, least) in means.items()
    }).drop(*added)


def rolling_std(x, w: WindowSpec, n: int, min_periods: int | None = None) -> Column:
    """Sample standard deviation over the trailing rows."""
    return rolling(F.stddev_samp, x, w, n, min_periods)


def pct_change(x, w: WindowSpec, periods: int = 1) -> Column:
    """``x / x[periods rows earlier] - 1``, null on the first rows or a zero base."""
    x = F.col(x) if isinstance(x, str) else x
    return F.try_divide(x, F.lag(x, periods).over(w)) - 1


def forward_fill(x, w: WindowSpec) -> Column:
    """Last non-null value up to the current row."""
    return F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def backward_fill(x, w: WindowSpec) -> Column:
    """First non-null value from the current row on."""
    return F.first(x, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
