"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import discard, stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with ``least``, the smallest of the node and all its others."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of the edges (a, b); the component is its smallest node.

    Each step halves distances at least; the edges never grow in number, and no node's
    neighbours are gathered.  Loops and repeated edges do no harm.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = last = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _to_least(large)
        edges = small.select("node", F.col("least").alias("other")).union(
            small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct()
        edges = stored(edges, "components")
        if last is not None:
            discard(last)
        last = edges
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            roots = edges.select(F.col("other").alias("node")).distinct()
            return edges.union(roots.withColumn("other", F.col("node"))).withColumnRenamed("other", "component")
        before = now
