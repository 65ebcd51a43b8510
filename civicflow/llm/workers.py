"""Makes this package importable in the Python workers of a cluster."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import civicflow

ARCHIVE = "civicflow-package"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that functions run in
    batches there find it, whether or not it is installed on them."""
    context = spark.sparkContext
    if any(name.endswith(f"{ARCHIVE}.zip") for name in context.listFiles):
        return
    package = Path(civicflow.__file__).parent
    base = Path(tempfile.mkdtemp(prefix="civicflow-"), ARCHIVE)  # Spark serves the file from the driver
    context.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))
