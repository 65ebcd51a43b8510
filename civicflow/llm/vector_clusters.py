"""Centroid clustering of quantised vectors. Blocks of dimensions are stored as codes into
dictionaries of their distinct subvectors, so a round measures each subvector only once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import stored
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

CLUSTERS, ROUNDS, DIMENSIONS = 16, 3, 64
#: A component x becomes the integer floor(SCALE * x).
SCALE = 64
#: Vectors that share their dictionaries; so many codes fit in two bytes.
CHUNK = 1 << 14
#: Larger components have no exact squared distance in 64 bits.
LARGEST = 1 << 20


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of integers as codes: one for each pair of dimensions, into the distinct pairs
    of values that occur there. Returns the codes (a row for each pair of dimensions),
    all dictionaries one after another, and their sizes. Nothing is lost."""
    if values.shape[1] % 2:
        values = np.pad(values, ((0, 0), (0, 1)))
    whole = np.ascontiguousarray(values, np.int32).view(np.int64)  # two dimensions as one number
    found = [np.unique(column, return_inverse=True) for column in whole.T]
    return (np.array([codes for _, codes in found], np.uint16), np.concatenate([own for own, _ in found]).view(np.int32).reshape(-1, 2),
            np.array([len(own) for own, _ in found], np.int32))


def distances(codes: np.ndarray, subvectors: np.ndarray, sizes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors (rows) to all centroids: those of the distinct
    subvectors, added up by code."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    parts = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2))).reshape(len(centroids), -1, 2)
    for block, (own, code) in enumerate(zip(np.split(subvectors.astype(np.int64), np.cumsum(sizes)[:-1]), codes)):
        total += ((own[:, None] - parts[:, block]) ** 2).sum(-1)[code]
    return total


def sums(codes: np.ndarray, subvectors: np.ndarray, sizes: np.ndarray, cluster: np.ndarray, count: int) -> np.ndarray:
    """The sum of each cluster's vectors, from how often it has each subvector."""
    out = []
    for own, code in zip(np.split(subvectors.astype(np.int64), np.cumsum(sizes)[:-1]), codes):
        times = np.bincount(cluster * len(own) + code, minlength=count * len(own)).reshape(count, len(own))
        out.append(times @ own)
    return np.concatenate(out, axis=1)


def _encoded(kept: DataFrame) -> DataFrame:
    """``CHUNK`` vectors a row: their ids, codes and dictionaries."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                values = np.floor(SCALE * part["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(part.num_rows, -1)
                codes, subvectors, sizes = encode(values.astype(np.int32))
                ids = part["vec_id"]
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([codes.tobytes()], pa.binary()),
                    pa.array([subvectors.tobytes()], pa.binary()), pa.array([sizes.tobytes()], pa.binary())],
                    ["ids", "codes", "subvectors", "sizes"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(pack, f"ids array<{kind}>, codes binary, subvectors binary, sizes binary")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The ids and the arrays of each stored chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            codes, subvectors, sizes = (np.frombuffer(batch[name][row].as_py(), kind) for name, kind in (
                ("codes", np.uint16), ("subvectors", np.int32), ("sizes", np.int32)))
            yield batch["ids"][row].values, codes.reshape(len(sizes), -1), subvectors.reshape(-1, 2), sizes


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. A task sends one sum for each cluster and dimension."""
    count, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dims + 1), np.int64)
        for _, *chunk in _chunks(batches):
            cluster = distances(*chunk, centroids).argmin(1)  # the first of equal ones
            total[:, :dims] += sums(*chunk, cluster, count)[:, :dims]
            total[:, dims] += np.bincount(cluster, minlength=count)
        cluster, at = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, at, total)], ["cluster", "at", "total"])

    found = chunks.mapInArrow(add, "cluster int, at int, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((count, dims + 1), np.int64)
    for row in found:
        total[row["cluster"], row["at"]] = row["total"]
    n = total[:, dims:]
    return np.where(n > 0, total[:, :dims] // np.maximum(n, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest centroid of each vector, its squared distance, and the sums of these
    distances over the cluster and over all.

    Vectors of another length, or with a component that is NULL, not finite or beyond a
    million, are left out. The centroids start as the vectors whose ids have the lowest
    digests (rows without an id come last), so they don't depend on how rows lie. In each
    round every vector goes to its nearest centroid, the first of equal ones, and each
    centroid to the rounded-down mean of its vectors; one without vectors stays. All
    arithmetic is in integers. The driver holds only centroids.
    """
    ship_package(vectors.sparkSession)
    usable = lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", usable))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.floor(SCALE * np.array([row["vector"] for row in first], float).reshape(-1, dimensions)).astype(np.int64)
    if not first:
        centroids = np.zeros((1, dimensions), np.int64)  # for no vectors at all
    chunks = stored(_encoded(kept), "encoded-vectors")
    for _ in range(rounds):
        centroids = _moved(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, *chunk in _chunks(batches):
            found = distances(*chunk, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.argmin(1).astype(np.int32)), pa.array(found.min(1))], ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    out = stored(chunks.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in out.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]
    return out.select("*", F.get(F.lit([inertia.get(c, 0) for c in range(len(centroids))]), "cluster").cast("long").alias("cluster_inertia"),
                      F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(F.lit(digests), "cluster").alias("centroid_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in sixteen clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
