"""Sorted ranges of a table whose tasks also see the rows just outside their range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranges(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with each range (``part``) in a partition of its own."""
    return rows.repartitionById(_ranges(rows), F.col("part"))


def with_neighbours(rows: DataFrame, key: str, ring: bool = False) -> DataFrame:
    """Cut ``rows`` into ranges of the never-NULL column ``key``, numbered ``part``.

    Each range also gets copies of the rows with the last key before it (``guest`` -1)
    and the first key after it (``guest`` 1; its own rows have 0), so that sorting a
    range by guest and key gives every row its neighbours in the whole table. With
    ``ring`` the first key follows the last. The driver sees two keys for each range.
    """
    found = (rows.select(key).repartitionByRange(_ranges(rows), key).groupBy(F.spark_partition_id().alias("at"))
             .agg(F.min(key).alias("first"), F.max(key).alias("last")).collect())
    ends = sorted((r["first"], r["last"]) for r in found)
    if not ends:
        return rows.withColumns({"part": F.lit(0), "guest": F.lit(0)})
    firsts, lasts = F.lit([e[0] for e in ends]), F.lit([e[1] for e in ends])
    steps = F.lit([1 << i for i in reversed(range(len(ends).bit_length()))])
    # binary search for the last range that begins at or before the key
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step < len(ends)) & (F.get(firsts, at + step) <= F.col(key)), at + step).otherwise(at))
    before = F.when(F.col("_own") > 0, F.col("_own") - 1).otherwise(F.lit(len(ends) - 1 if ring else None).cast("int"))
    after = F.when(F.col("_own") < len(ends) - 1, F.col("_own") + 1)
    place = lambda at, guest: F.struct(at.alias("part"), F.lit(guest).alias("guest"))
    places = F.array(place(F.col("_own"), 0),
                     place(F.when(F.col(key) == F.get(firsts, F.col("_own")), before), 1),
                     place(F.when(F.col(key) == F.get(lasts, F.col("_own")), after), -1))
    return (rows.withColumn("_own", part)
            .withColumn("_place", F.explode(F.filter(places, lambda p: p["part"].isNotNull())))
            .select(*rows.columns, "_place.part", "_place.guest"))
