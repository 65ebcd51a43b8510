"""Writers for tables, JSON-array feeds and CSV datasets, with matching readers."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators.aggregates import with_row_count
from civicflow.session import ship_by_value

ship_by_value(sys.modules[__name__])


def _textual(df: DataFrame) -> DataFrame:
    """Dates as ``YYYY-MM-DD`` and times as ``YYYY-MM-DD HH:MM:SS`` with a fraction
    only when it is non-zero, so files read the same in any engine."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampNTZType, T.TimestampType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _array_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's JSON objects into one JSON array, one element per line."""
    first = True
    for pdf in batches:
        if pdf.empty:
            continue
        objs = pdf["value"]
        prefix = pd.Series([","] * len(objs), dtype=object)
        if first:
            prefix.iloc[0] = "["
            first = False
        yield pd.DataFrame({"value": prefix.values + objs.values})
    yield pd.DataFrame({"value": ["[]" if first else "]"]})


def json_objects(df: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """One JSON object per row (column ``value``), serialised on the JVM."""
    return _textual(df).select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                         {"ignoreNullFields": "false" if keep_nulls else "true"}).alias("value"))


def write_json_objects(objs: DataFrame, path: str, single_file: bool = True, rows: int | None = None) -> int:
    """Write serialised objects (column ``value``) as top-level JSON arrays.

    With ``single_file`` one task writes the one array file; only the serialised text
    is shuffled to it, and the brackets and commas are placed on the JVM from each
    row's position in that partition, so no Python runs. ``rows`` (the row count, if
    the caller knows it) saves a count. Otherwise every partition writes its own valid
    array. Zero rows give the text ``[]``. Returns the row count observed while writing.
    """
    spark = objs.sparkSession
    if not single_file:
        counted, obs = with_row_count(objs.select("value"))
        counted.mapInPandas(_array_lines, "value string").write.mode("errorifexists").text(path)
        return int(obs.get["rows"])
    n = objs.count() if rows is None else rows
    if n == 0:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("errorifexists").text(path)
        return 0
    counted, obs = with_row_count(objs.select("value"))
    single = counted.repartition(1).withColumn("__i", F.monotonically_increasing_id())
    line = F.concat(F.when(F.col("__i") == 0, F.lit("[")).otherwise(F.lit(",")), F.col("value"),
                    F.when(F.col("__i") == n - 1, F.lit("]")).otherwise(F.lit("")))
    single.select(line.alias("value")).write.mode("errorifexists").text(path)
    written = int(obs.get["rows"])
    if written != n:
        raise RuntimeError(f"input changed while writing {path}: counted {n}, wrote {written} rows")
    return written


def write_json_array(df: DataFrame, path: str, single_file: bool = True, rows: int | None = None) -> int:
    """Write rows as top-level JSON arrays with explicit nulls; returns the row count.

    Dates are written as ``YYYY-MM-DD`` and times as ``YYYY-MM-DD HH:MM:SS`` with a
    fraction only when non-zero.
    """
    return write_json_objects(json_objects(df), path, single_file, rows)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of top-level JSON arrays, with a declared schema.

    Absent keys and explicit nulls both read as NULL. Files are read in parallel; a
    single array file is not splittable, which is why large feeds are written as
    several files.
    """
    return (spark.read.schema(schema)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]")
            .option("dateFormat", "yyyy-MM-dd")
            .json(path))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write CSV with a header: NULL as an unquoted empty field, ``''`` as ``""``,
    doubled inner quotes, padding kept. Returns the row count observed while writing."""
    out, obs = with_row_count(_textual(df))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any RFC-4180 CSV) with declared types.

    Quoted fields may span lines; an unquoted empty field is NULL and ``""`` is ``''``.
    """
    opts = dict(CSV_OPTIONS)
    opts["header"] = "true" if header else "false"
    # The parser hands back nullValue for an unquoted empty field and emptyValue for
    # "", and Spark turns whatever equals nullValue into NULL. A value no field can
    # hold as nullValue keeps the two apart.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    opts.pop("lineSep")
    return (spark.read.schema(schema).options(**opts)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def read_sheet_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headerless CSV read positionally as text columns; empty fields read as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", "false").option("multiLine", "true")
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))


@contextmanager
def written_once(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Write ``df`` once to a new folder under the shared root and yield it read back;
    the folder is removed when the block ends.

    Every check and export inside the block reads the same written copy, so the plan
    that made it runs once, and the copy cuts the lineage for any retry.
    """
    from civicflow.session import fresh_dir, remove_made

    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    try:
        yield materialize(df, path)
    finally:
        remove_made(spark, path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a table in full as Parquet at a new path and return it read back.

    Cuts the lineage: later steps read the written files, not the plan that made them.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
