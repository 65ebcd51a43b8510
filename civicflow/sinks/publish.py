"""Create-or-replace publishing of datasets (CSV) and feeds (one JSON array file).

A publish writes a new version and commits it last. The first publish of a dataset
fixes its title and primary key; later ones replace every row under that identity
(never an upsert). A refresh that would change a published column's type is refused
before anything is written, so readers keep seeing the last good version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.operators.quality import type_changes
from civicflow.session import promote_single_file
from civicflow.sinks.versions import Commit, VersionedStore, empty_frame
from civicflow.sinks.writers import read_csv, read_json_array, write_csv, write_json_array


class SchemaChangeError(RuntimeError):
    """A refresh would change the type of a published column."""

    def __init__(self, changes: list[tuple[str, str, str, str]]):
        self.changes = changes
        super().__init__("refusing to change published column types: " + ", ".join(
            f"{c[1]} {c[2]} -> {c[3]}" for c in changes))


class CheckFailed(RuntimeError):
    """A data-quality check reported violations, so the publish was stopped."""


@dataclass(frozen=True)
class Published:
    commit: Commit
    rows: int


def dataset_title(name: str) -> str:
    """Title of a new dataset: its name with underscores as spaces, in title case."""
    return name.replace("_", " ").title()


def dataset_store(spark: SparkSession, root: str, name: str) -> VersionedStore:
    return VersionedStore(spark, f"{root.rstrip('/')}/datasets/{name}")


def feed_store(spark: SparkSession, root: str, name: str) -> VersionedStore:
    return VersionedStore(spark, f"{root.rstrip('/')}/feeds/{name}")


def refuse_type_changes(df: DataFrame, store: VersionedStore, name: str) -> Commit | None:
    """Raise :class:`SchemaChangeError` if ``df`` would change a published column's type;
    returns the last committed version."""
    latest = store.latest()
    changes = type_changes(latest.schema, df.schema, name) if latest else []
    if changes:
        raise SchemaChangeError(changes)
    return latest


def publish_dataset(df: DataFrame, root: str, name: str, primary_key: str | None = None,
                    checks: dict | None = None, as_of: str | None = None) -> Published:
    """Create the dataset on first publish, else replace all of its rows.

    Raises :class:`SchemaChangeError` (writing nothing) when a column already
    published would change type. The row count is observed during the write.
    ``checks`` (results of data-quality checks) and ``as_of`` (the run's publish time) are
    recorded in the version's commit.
    """
    store = dataset_store(df.sparkSession, root, name)
    latest = refuse_type_changes(df, store, name)
    title = latest.title if latest else dataset_title(name)
    key = latest.primary_key if latest else primary_key
    version = store.next_version(latest)
    data_dir = store.new_data_dir(version)
    rows = write_csv(df, store.data_path(data_dir, "data.csv"))
    commit = store.commit(version, name, df.schema, {"csv": f"{data_dir}/data.csv"}, rows, title, key, checks, as_of)
    return Published(commit, rows)


def repeated_keys(df: DataFrame, key: str) -> dict:
    """Run the uniqueness check on ``key`` and summarise it for a commit record."""
    from civicflow.operators.quality import check_unique

    summary = check_unique(df, key, "").agg({"rows": "count"}).first()[0]
    return {f"repeated {key} values": int(summary or 0)}


def publish_or_report(df: DataFrame, root: str, name: str, primary_key: str | None = None) -> DataFrame:
    """Publish a refresh, or report why it was refused.

    Returns the published columns whose type the refresh would change (dataset,
    column, published_type, new_type); an empty report means it was published. A
    refused refresh writes nothing, so readers keep the previous version.
    """
    spark = df.sparkSession
    try:
        publish_dataset(df, root, name, primary_key)
        changes: list = []
    except SchemaChangeError as err:
        changes = err.changes
    return spark.createDataFrame(changes, "dataset string, column string, published_type string, new_type string")


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of the last committed version of a dataset, with its published types."""
    store = dataset_store(spark, root, name)
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"dataset {name} has never been published")
    return read_csv(spark, latest.path(store.root, "csv"), latest.schema)


def publish_feed(df: DataFrame, root: str, name: str, checks: dict | None = None, as_of: str | None = None) -> Published:
    """Publish ``feeds/<name>.json``, one JSON array with explicit nulls, in a new version.

    A feed is one file whatever its size, written row by row by one task. The version also
    holds its rows as Parquet, which a later run reads in parallel. Pass a
    materialised DataFrame: it is counted before it is written.
    """
    store = feed_store(df.sparkSession, root, name)
    latest = refuse_type_changes(df, store, name)
    version = store.next_version(latest)
    data_dir = store.new_data_dir(version)
    rel = f"{data_dir}/feeds/{name}.json"
    scratch = store.data_path(data_dir, f"_writing_{name}")
    rows = write_json_array(df, scratch, single_file=True, rows=df.count())
    promote_single_file(df.sparkSession, scratch, store.data_path(data_dir, f"feeds/{name}.json"))
    df.write.parquet(store.data_path(data_dir, "rows"))
    commit = store.commit(version, name, df.schema, {"feed": rel, "rows": f"{data_dir}/rows"}, rows, checks=checks, as_of=as_of)
    return Published(commit, rows)


def read_published(spark: SparkSession, store: VersionedStore, commit: Commit, what: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Rows of one known committed version (``what`` is ``feed`` or ``csv``)."""
    path = commit.path(store.root, what)
    if what == "csv":
        return read_csv(spark, path, schema or commit.schema)
    return read_json_array(spark, path, schema or commit.schema)


def read_feed(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of the last committed feed version, or an empty typed table before the
    first publish. ``schema`` defaults to the schema recorded at publish time."""
    store = feed_store(spark, root, name)
    latest = store.latest()
    if latest is None:
        if schema is None:
            raise FileNotFoundError(f"feed {name} has never been published")
        return empty_frame(spark, schema)
    return read_json_array(spark, latest.path(store.root, "feed"), schema or latest.schema)


def table_store(spark: SparkSession, root: str, name: str) -> VersionedStore:
    return VersionedStore(spark, f"{root.rstrip('/')}/tables/{name}")


def replace_table(df: DataFrame, root: str, name: str, version: int | None = None) -> Published:
    """Replace a table in full: write a new Parquet version, then commit it.

    The plan may read the very table it replaces: the old version stays on disk and
    visible until the new one is committed, so a failure never empties the table.
    """
    store = table_store(df.sparkSession, root, name)
    version = store.next_version() if version is None else version
    data_dir = store.new_data_dir(version)
    from civicflow.operators.aggregates import with_row_count

    counted, obs = with_row_count(df)
    counted.write.mode("errorifexists").parquet(store.data_path(data_dir, "data"))
    commit = store.commit(version, name, df.schema, {"parquet": f"{data_dir}/data"}, int(obs.get["rows"]))
    return Published(commit, commit.rows or 0)


def read_table_files(spark: SparkSession, store: VersionedStore, schema: T.StructType, buckets: dict) -> DataFrame:
    """The rows in some buckets of a table that is kept in buckets."""
    paths = [f"{store.root}/{own['path']}" for own in buckets.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else empty_frame(spark, schema)


def read_table_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The last committed version of a table, written whole or in buckets."""
    store = table_store(spark, root, name)
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"table {name} has never been written")
    if "buckets" in latest.files:
        return read_table_files(spark, store, latest.schema, latest.files["buckets"])
    return spark.read.schema(latest.schema).parquet(latest.path(store.root, "parquet"))
