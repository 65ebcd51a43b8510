"""Near-duplicate vectors: tiles of int8 products whose rounding errors are bounded for each
vector, so that only pairs that can reach the threshold are computed in full precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.tables import join_members, stored
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

COSINE = 0.98
#: Vectors of a strip; a task compares two strips, or one with itself.
STRIP = 1 << 15
#: Rows and columns of a product that is held at once.
SIDE = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Non-zero rows, scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 rows, the step of each row, and the length of what it lost."""
    step = np.abs(vectors).max(1, keepdims=True) / 127
    codes = np.rint(vectors / step).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - step * codes, axis=1, keepdims=True)


def highest_cosines(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """Upper bounds of the cosines between two sets of quantised vectors.

    With x = x' + e and y = y' + f, where x' and y' are the rounded vectors, x.y exceeds
    x'.y' by at most |e| (1 + |f|) + |f|. Two more columns add this in the same product;
    the last term covers the rounding of the product itself.
    """
    (codes, step, lost), (codes2, step2, lost2) = a, b
    left = np.hstack([step * codes, lost, np.ones_like(lost)]).astype(np.float32)
    right = np.hstack([step2 * codes2, 1 + lost2, lost2]).astype(np.float32)
    return left @ right.T + np.float32(left.shape[1] * 2.0**-21)


def linked_pairs(a: np.ndarray, b: np.ndarray, qa: tuple, qb: tuple, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``a`` and ``b`` with a cosine of ``least`` or more."""
    i, j = np.nonzero(highest_cosines(qa, qb) >= np.float32(least))
    if len(i) * 16 > len(a) * len(b):  # so many that a whole product is cheaper
        return np.nonzero(a @ b.T >= least)
    good = np.einsum("nd,nd->n", a[i], b[j]) >= least
    return i[good], j[good]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, which names the group of each item by its lowest one, after joining the
    groups of each pair of ``a`` and ``b``."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != (above := root[root])).any():
            root = above


def tile_links(vectors: np.ndarray, copies: np.ndarray, second: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one is linked to in a tile, counting copies, and the first
    vector of its group there. ``second`` marks the other strip; without any, all are
    compared with each other."""
    vectors = unit(vectors)
    codes = quantised(vectors)
    one, other = np.flatnonzero(~second), np.flatnonzero(second)
    same = not len(other)
    other = one if same else other
    count, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for start in range(0, len(one), SIDE):
        a = one[start:start + SIDE]
        for start2 in range(start if same else 0, len(other), SIDE):
            b = other[start2:start2 + SIDE]
            i, j = linked_pairs(vectors[a], vectors[b], tuple(x[a] for x in codes), tuple(x[b] for x in codes), least)
            i, j = a[i], b[j]
            if same and start == start2:
                i, j = i[i < j], j[i < j]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            root = joined(root, i, j)
    return count, root


def link_vectors(vectors: DataFrame, least: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Each vector with the number of others that it is linked to (``n_links``), by equal
    labels and a cosine of ``least`` or more; the lowest id that links lead to in any number
    of steps (``component_id``); and whether that is its own (``kept``).

    Equal vectors are merged first. A label's vectors are dealt into strips and every two
    strips meet in one task, which sends on a count and a group for each vector, never a
    pair. Vectors that are NULL, zero, or hold NULL or non-finite components, and rows
    without a label or an id, are linked to nothing. So are vectors of different lengths.
    Rows that share an id count as several vectors.
    """
    ship_package(vectors.sparkSession)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    # 128 bits tell vectors apart; unusable ones have no second half, and their ids spread them over the tasks
    rows = rows.withColumns({"h1": F.when(usable, F.xxhash64("label", "vector")).otherwise(F.xxhash64("vec_id")),
                             "h2": F.when(usable, F.xxhash64("vector", "label", F.lit(1)))})
    distinct = stored(rows.where("h2 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "distinct-vectors")

    group = ["label", "dims"]
    single = distinct.select("first", "copies", "label", F.size("vector").alias("dims"), "vector")
    large = single.groupBy(group).count().where(F.col("count") > STRIP).select(*group, F.ceil(F.col("count") / STRIP).cast("int").alias("strips"))
    single = single.join(large, group, "left").withColumn("strips", F.coalesce("strips", F.lit(1)))
    single = single.withColumn("own", F.pmod(F.xxhash64("first"), "strips").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
    tiles = single.select(*group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                          (F.col("own") > F.col("other")).alias("second"), "first", "copies", "vector")

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        flat = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        second = tile["second"].to_numpy()
        count, root = tile_links(flat.reshape(tile.num_rows, -1), tile["copies"].to_numpy(), second, least)
        linked = np.flatnonzero(count)
        return pa.table({"first": tile["first"].take(linked), "n_links": count[linked], "near": tile["first"].take(root[linked])})

    kind = single.schema["first"].dataType.simpleString()
    links = stored(tiles.groupBy(*group, "i", "j").applyInArrow(compare, f"first {kind}, n_links long, near {kind}"), "vector-links")
    groups = components(links.select(F.col("first").alias("a"), F.col("near").alias("b")))
    found = (distinct.select("h1", "h2", "first", "copies")
             .join(links.groupBy("first").agg(F.sum("n_links").alias("n_links")), "first", "left")
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("h1", "h2", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    out = join_members(rows.select("vec_id", "h1", "h2"), stored(found, "vector-groups"), ["h1", "h2"], "copies")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near duplicates of the same label."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
