"""Ranks and numbers over groups of any size, without ordering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges that a group is cut into.
RANGES = 128


def spread_rank(df: DataFrame, by: list[str], value: str, name: str, descending: bool = False) -> DataFrame:
    """Add the rank of ``value`` within each ``by`` group as ``name``: equal values share it and leave gaps, nulls come last.

    Values are cut into ranges at a sample of ``RANGES`` distinct values, the same at every run.  Rows are ranked within
    their range, and the rows of earlier ranges of their group are added.  ``df`` is read three times, so it should be a
    stored table or cheap.
    """
    sample = df.where(F.col(value).isNotNull()).select(value).distinct().orderBy(F.xxhash64(value), value).limit(RANGES)
    bounds = sorted(row[0] for row in sample.collect())
    place = F.lit(0)
    if bounds:
        place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col(value)))
    place = F.when(F.col(value).isNull(), F.lit(len(bounds) + 1)).otherwise(-place if descending else place)
    placed = df.withColumn("_range", place)
    # At most RANGES + 2 rows a group.
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*by, "_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select(*by, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = placed.withColumn("_inner", F.rank().over(Window.partitionBy(*by, "_range").orderBy(order)))
    return ranked.join(offsets, [*by, "_range"]).withColumn(name, (F.col("_before") + F.col("_inner")).cast("int")).select(*df.columns, name)
