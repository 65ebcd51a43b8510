"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import shared_root


def _stars(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (only the lower ones unless ``both_ways``) to the
    lowest of them. A node's neighbours are never gathered: their minimum is joined back."""
    if both_ways:
        pairs = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = pairs.join(least, "a")
    if both_ways:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return linked.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node that it is linked to in any number of
    steps, for each node of ``links`` (columns ``a`` and ``b``) but the lowest ones.

    Rounds of star contraction, about the logarithm of the graph's width, each cut off
    from its lineage by a checkpoint.
    """
    shared_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        pairs = _stars(_stars(pairs, True), False).checkpoint()
