"""Session helpers: table loading and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "civicflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir`` as the cluster names it. A local session that has
    none gets a fresh private folder; on a cluster, where executors would not share it,
    a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicflow-"))
        root = sc.getCheckpointDir()
    return root


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` on its (Hadoop-compatible) file system; none if
    it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()] if fs.exists(hpath) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its (Hadoop-compatible) file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def promote_single_file(spark: SparkSession, written_dir: str, final_path: str) -> None:
    """Move the one data file Spark wrote into ``written_dir`` to ``final_path``, then
    remove ``written_dir`` (a folder this run created for the write)."""
    fs, folder = _fs(spark, written_dir)
    parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {written_dir}, found {len(parts)}")
    _, target = _fs(spark, final_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {final_path}")
    fs.delete(folder, True)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a path from an argument or setting)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value, so executors run them
    without having this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique location under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
