"""Keyed tables in hash buckets, of which a batch rewrites only those that it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import remove_made
from civicflow.sinks.publish import Published, read_table_files, table_store

BUCKETS = 64
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class BucketTable:
    """A table whose rows lie in buckets by a hash of ``keys``. Each version's commit record
    names the folder of every bucket, so untouched buckets are shared between versions.

    Folders that this object wrote are removed once two later versions don't use them; a
    reader of the last version or the one before it is never disturbed.
    """

    def __init__(self, root: str, name: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.root, self.name, self.keys, self.buckets = root, name, list(keys), buckets
        self.made: set[str] = set()
        self.retired: set[str] = set()

    def merge(self, batch: DataFrame, merge: Merge, version: int) -> Published:
        """Commit ``version``: ``merge(previous rows or None, batch)`` in the buckets that the
        batch has rows for. Rows must keep their keys. The driver sees one number a bucket."""
        spark = batch.sparkSession
        store = table_store(spark, self.root, self.name)
        latest = store.latest()
        held: dict = dict(latest.files["buckets"]) if latest else {}
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched, before = None, {}
        if held:
            batch = batch.persist()  # read twice: for its buckets, then for its rows
            touched = {str(row[0]) for row in batch.select(bucket).distinct().collect()}
            before = {k: held.pop(k) for k in touched if k in held}
        previous = read_table_files(spark, store, latest.schema, before) if before else None
        merged = merge(previous, batch)
        if touched is None or touched:
            data_dir = store.new_data_dir(version)
            path = store.data_path(data_dir, "data")
            merged.withColumn("_bucket", bucket).repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
            for row in spark.read.schema("_bucket int").parquet(path).groupBy("_bucket").count().collect():
                folder = f"{data_dir}/data/_bucket={row['_bucket']}"
                held[str(row["_bucket"])] = {"path": folder, "rows": row["count"]}
                self.made.add(folder)
        if touched is not None:
            batch.unpersist()
        rows = sum(own["rows"] for own in held.values())
        commit = store.commit(version, self.name, merged.schema, {"buckets": held}, rows)
        for folder in self.retired:
            remove_made(spark, f"{store.root}/{folder}")
        self.retired = {own["path"] for own in before.values()} & self.made
        self.made -= self.retired
        return Published(commit, rows)
