"""Intermediate results as tables in the cluster's shared folder, and joins that large
groups don't slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import fresh_dir

#: A group with more than this part of all rows is sent to its members instead of the other way round.
LARGE_SHARE = 1000


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder and read again: lost executors cost no
    recomputation, and the planner knows the size before it chooses a join."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_members(members: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """``members`` with the columns of their group, or NULLs where there is none.

    ``groups`` has one row for each key and the number of its members in ``size``. Groups
    with over a thousandth of all members, so fewer than a thousand, are broadcast; only the
    members of the others are shuffled. No task gets a large group whole.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_SHARE > total
    mark = groups.where(large).withColumn("_large", F.lit(True))
    found = members.join(F.broadcast(mark), key, "left")
    rest = found.where("_large is null").select(members.columns).join(groups.where(~large), key, "left")
    return found.where("_large").drop("_large").unionByName(rest)
