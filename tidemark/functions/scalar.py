"""Scalar Column helpers.

All helpers build JVM-side expressions so they stay inside whole-stage
codegen, except :func:`two_sided_normal_p`, which is an Arrow-batched pandas
UDF applied only to small aggregate results.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOUBLE_MAX = 1.7976931348623157e308

# A decimal number in ASCII: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ticker(c) -> Column:
    """Symbol as a key: surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def div0(a, b) -> Column:
    """``a / b`` where a non-zero value over zero gives 0 and ``0 / 0`` stays null.

    This is the scoring service's division: infinities become 0, while the
    undefined ratio stays missing so that a later ``dropna`` removes the row.
    """
    a, b = _col(a), _col(b)
    return F.when((b == 0) & (a != 0), F.lit(0.0)).otherwise(F.try_divide(a, b))


def clip(x, lo: float, hi: float) -> Column:
    """Bound ``x`` to ``[lo, hi]``; a null stays null (``greatest``/``least`` would not)."""
    x = _col(x)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def is_finite(x) -> Column:
    """True for a number that is neither NaN nor infinite."""
    x = _col(x)
    return x.between(-DOUBLE_MAX, DOUBLE_MAX)


def parse_decimal(text, trim: bool = True) -> Column:
    """Read text as a finite decimal number, or null.

    Accepts ASCII digits with an optional sign, decimal point and exponent.
    Decimal commas, non-ASCII digits, words, ``NaN`` and infinities give null.
    """
    t = F.trim(_col(text)) if trim else _col(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(value), value)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def next_weekday(d) -> Column:
    """Next Monday-to-Friday date after ``d``; holidays are ignored (Friday gives Monday)."""
    d = _col(d)
    wd = F.weekday(d)  # Monday = 0
    step = F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1)
    return F.date_add(d, step)


def calendar_parts(d) -> dict[str, Column]:
    """Year, month, quarter and Monday-based day of week of a date column."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.weekday(d),
    }


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if v is None or v != v else math.erfc(abs(v) / math.sqrt(2.0)))


def two_sided_normal_p(z) -> Column:
    """Two-sided p-value ``2 * (1 - Phi(|z|))`` of a standard normal statistic.

    Spark has no ``erf``; this uses ``math.erfc`` in an Arrow-batched UDF,
    meant for small aggregate outputs such as one row per test.
    """
    return _two_sided_p(_col(z))
