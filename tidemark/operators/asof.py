"""As-of joins: attach to each left row the latest right row dated on or before it.

Two strategies, both equi-joins or partitioned windows rather than a
nested-loop range join:

* without a ``by`` key the right side is a calendar-indexed table (at most one
  row per date, such as the macro table).  Each right row is expanded into the
  days it is in force and equi-joined on the day.  The expanded size equals the
  days spanned, which is known from two scalars before the join; it is
  broadcast only when that count is under ``broadcast_rows``, otherwise the join
  shuffles on the day key.
* with a ``by`` key (per-ticker marks, fundamentals) left and right rows are
  unioned and the latest right row is carried forward with
  ``last(..., ignorenulls)`` over a window partitioned by the key.  One key holds
  one series of daily rows, so partitions stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
# A calendar-indexed table has one row per day: 2,000,000 rows is over 5,000 years.
CALENDAR_BROADCAST_ROWS = DEFAULT_BROADCAST_ROWS


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting ``df`` and finding at most ``max_rows`` rows.

    Meant for dimension-like tables (calendar days, one row per ticker) whose
    count is cheap; a larger table is left to the planner's shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def asof_join_calendar(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join each row to the right row with the greatest date on or before ``left_on``.

    ``right`` must hold at most one row per ``right_on`` date.  Left rows dated
    before the first right date get nulls.  The whole right row is taken,
    missing values included.
    """
    bounds = right.agg(F.min(right_on).alias("lo"), F.max(right_on).alias("hi")).first()
    right_cols = [c for c in right.columns if c != right_on]
    if bounds is None or bounds["lo"] is None:
        return left.select("*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    lo, hi = bounds["lo"], bounds["hi"]
    days = (hi - lo).days + 1
    w = Window.orderBy(right_on)
    expanded = right.withColumn("_next", F.lead(right_on).over(w)).select(
        F.explode(F.sequence(F.col(right_on), F.coalesce(F.date_sub("_next", 1), F.col(right_on)))).alias("_day"),
        *right_cols,
    )
    if days <= broadcast_rows:
        expanded = F.broadcast(expanded)
    keyed = left.withColumn("_day", F.least(F.col(left_on), F.lit(hi)))
    return keyed.join(expanded, "_day", "left").drop("_day")


def asof_join_by(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    right_cols: list[str],
) -> DataFrame:
    """Per ``by`` key, attach the ``right_cols`` of the latest right row dated on or before the left row.

    A right row dated on the left row's date applies to it.  Left rows with no
    earlier right row get nulls.  Right rows that are identical copies are
    harmless; right rows must not conflict on (by, date).
    """
    left_cols = left.columns
    tagged_left = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_on).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(
            "struct<" + ",".join(f"`{c}`:{right.schema[c].dataType.simpleString()}" for c in right_cols) + ">"
        ).alias("_r"),
    )
    tagged_right = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != by else F.col(by) for c in left_cols],
        F.col(right_on).alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(*[F.col(c) for c in right_cols]).alias("_r"),
    )
    w = (
        Window.partitionBy(by)
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        tagged_left.unionByName(tagged_right)
        .withColumn("_r", F.last("_r", ignorenulls=True).over(w))
        .filter(F.col("_side") == 1)
        .select(*left_cols, *[F.col("_r").getField(c).alias(c) for c in right_cols])
    )
