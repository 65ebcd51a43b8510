"""Weighted hash tree: documents descend from region to rack to shard by hash draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.session import read_table

#: Region -> rack -> shard -> weight. Four racks of four shards in two regions.
SIXTEEN_SHARDS = {
    f"region-{r}": {f"rack-{r}-{k}": {8 * r + 4 * k + s: 1.0 for s in range(4)} for k in range(2)}
    for r in range(2)
}


def with_new_region(tree: dict, weight: float = 1.0) -> dict:
    """``tree`` and one more shard in a region of its own. No weight in the old regions
    changes, so documents move only into the new shard."""
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{new}": {f"rack-of-{new}": {new: weight}}}


def _weight(node) -> float:
    return float(node) if not isinstance(node, dict) else sum(map(_weight, node.values()))


def _draw(key: Column, name, weight: float) -> Column:
    """An exponential draw with the node's weight as its rate; the least one wins, so a
    node wins in proportion to its weight, and a change of weight moves documents only
    to or from that node."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight)


def _descend(key: Column, node: dict) -> Column:
    live = {name: child for name, child in node.items() if _weight(child) > 0}
    below = {name: _descend(key, child) if isinstance(child, dict) else F.lit(name).cast("int")
             for name, child in live.items()}
    if len(live) == 1:
        return next(iter(below.values()))
    draws = [F.struct(_draw(key, name, _weight(child)).alias("draw"), F.lit(i).alias("child"))
             for i, (name, child) in enumerate(live.items())]
    won, chosen = F.least(*draws)["child"], None
    for i, shard in enumerate(below.values()):
        chosen = F.when(won == i, shard) if chosen is None else chosen.when(won == i, shard)
    return chosen


def shard_of(key: Column, tree: dict) -> Column:
    """The shard that the hash tree gives ``key``. At each level the children draw with
    the total weight below them. NULL keys share one shard."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), tree)


def assign_shards(docs: DataFrame, tree: dict, grown: dict | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard, its slot there, its size in bytes and a checksum.

    Slots number a shard's documents from 0 without gaps. They come from counts of small
    groups within each shard, so no task sees a whole shard. A NULL text counts as
    empty; repeated rows share a shard and take a slot each.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
        (shard_of(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the checksum spreads rows whose ids are NULL or repeated
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)).cast("int"))
    # one row for each shard and group: shards x shuffle partitions, whatever the input
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over sixteen shards, and where each would go with a seventeenth."""
    docs = read_table(spark, tables_dir, "documents")
    return assign_shards(docs, SIXTEEN_SHARDS, with_new_region(SIXTEEN_SHARDS))
