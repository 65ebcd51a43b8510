"""Versioned outputs: every write goes to a new version, and a version becomes
visible only when its commit record is written, last.

Readers list commit records and never see a partial write; nothing a reader may be
reading is ever overwritten, so a job may replace a table it is reading from. The
commit records are tiny Spark-written JSON tables, so the store works on any
Hadoop-compatible file system and needs no client library.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.session import folder_names

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("primary_key", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("files", T.StringType()),
    T.StructField("checks", T.StringType()),
    T.StructField("as_of", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    version: int
    name: str
    title: str | None
    primary_key: str | None
    schema: T.StructType
    rows: int | None
    files: dict
    checks: dict | None = None
    as_of: str | None = None

    def path(self, root: str, what: str) -> str:
        return os.path.join(root, self.files[what])


def version_dir(version: int) -> str:
    return f"v{version:08d}"


class VersionedStore:
    """A folder of numbered versions plus a ``_commits`` folder of commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_root(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> Commit | None:
        """The last committed version. Only its own record is read, however many there are."""
        for name in sorted(folder_names(self.spark, self.commits_root), reverse=True):
            r = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_root}/{name}").first()
            if r is not None:  # else its record is still being written
                return Commit(r.version, r.name, r.title, r.primary_key, T.StructType.fromJson(json.loads(r.schema)),
                              r.rows, json.loads(r.files), json.loads(r.checks) if r.checks else None, r.as_of)
        return None

    def next_version(self, latest: Commit | None = None) -> int:
        """The version after ``latest`` (read from the store when not given)."""
        latest = self.latest() if latest is None else latest
        return (latest.version if latest else 0) + 1

    def new_data_dir(self, version: int) -> str:
        """A fresh folder for a version's data. The random suffix keeps a restarted
        job clear of whatever a failed attempt left behind."""
        return f"{version_dir(version)}-{uuid.uuid4().hex[:10]}"

    def data_path(self, data_dir: str, what: str) -> str:
        return f"{self.root}/{data_dir}/{what}"

    def commit(self, version: int, name: str, schema: T.StructType, files: dict, rows: int | None = None,
               title: str | None = None, primary_key: str | None = None, checks: dict | None = None,
               as_of: str | None = None) -> Commit:
        """Write the commit record of a version whose data is already fully written.

        ``files`` maps names to paths relative to the store root; ``as_of`` is the publish
        time of the run. Two writers racing
        for one version number cannot both commit: the second record write fails.
        """
        record = [(version, name, title, primary_key, schema.json(), rows, json.dumps(files),
                   json.dumps(checks) if checks is not None else None, as_of)]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.commits_root}/{version_dir(version)}"))
        return Commit(version, name, title, primary_key, schema, rows, files, checks, as_of)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
