"""Stream sources and exactly-once table maintenance for micro-batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.session import is_folder
from civicflow.sinks.buckets import BucketTable
from civicflow.sinks.publish import read_table_version, replace_table, table_store


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` in ``folder``: the part files that land in it
    if it is a folder, else the one file. The schema is taken from the table once, up
    front. A batch takes every file that has landed, unless a number is given."""
    path = os.path.join(folder, f"{name}.parquet")
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_merger(root: str, name: str, keys: Sequence[str],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                 after: Callable[[int, DataFrame], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that folds each micro-batch into a versioned table.

    Batch ``b`` produces table version ``b + 1`` from the last committed version and
    the batch rows. Only the hash buckets of ``keys`` that the batch has rows for are read
    and written. A batch replayed after a restart finds its version committed and
    does not fold it again, so no row is counted twice; a batch that died before its
    commit is redone from the same previous version. ``after`` then runs on the table
    for that version every time, replays included, and must itself skip work it has
    already committed (see :func:`versioned_step`).
    """

    table = BucketTable(root, name, keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = table_store(spark, root, name)
        latest = store.latest()
        version = batch_id + 1
        if latest is None or latest.version < version:
            table.merge(batch, merge, version)
        if after is not None:
            after(version, read_table_version(spark, root, name))

    return apply


def versioned_step(root: str, name: str, build: Callable[[DataFrame], DataFrame]) -> Callable[[int, DataFrame], None]:
    """An ``after`` step that writes ``build(table)`` as version ``version`` of table
    ``name``, unless that version (or a later one) is already committed."""

    def step(version: int, table: DataFrame) -> None:
        latest = table_store(table.sparkSession, root, name).latest()
        if latest is not None and latest.version >= version:
            return
        replace_table(build(table), root, name, version=version)

    return step


def run_until_caught_up() -> dict:
    """The default trigger: process everything that has landed, then stop.

    Pass ``{"processingTime": "5 minutes"}`` (or any ``DataStreamWriter.trigger``
    keywords) instead to keep a job running.
    """
    return {"availableNow": True}


def checkpoint_of(work_root: str, job: str) -> str:
    return os.path.join(work_root, "checkpoints", job)
