"""Disclosure items de-duplicated as fetched pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import to_utc_naive
from civicflow.plans.disclosures import STAGE_DISCLOSURES_SQL
from civicflow.session import fresh_dir
from civicflow.streaming.common import checkpoint_of, run_available, run_until_caught_up, table_stream


def staged_distinct(stream: DataFrame) -> DataFrame:
    """Staged items, each distinct row emitted once however often or late it repeats.

    The de-duplication state holds one digest per distinct staged row, partitioned
    across the shuffle partitions. NULL and '' have different digests.
    """
    staged = stream.select(
        F.col("id").alias("transaction_id"), F.col("filingId").alias("filing_id"),
        F.col("filerName").alias("filer_name"), F.col("departmentName").alias("department"),
        F.col("positionName").alias("position"), F.col("templateName").alias("schedule_code"), "year",
        to_utc_naive(F.col("filingDate")).alias("filing_date"),
        to_utc_naive(F.col("periodStart")).alias("period_start"),
        to_utc_naive(F.col("periodEnd")).alias("period_end"),
        F.col("isArchived").alias("is_archived"), F.col("isSuperceded").alias("is_superseded"),
        "content")
    digest = F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in staged.columns))), 256)
    return staged.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")


def start_disclosure_dedupe(stream: DataFrame, work_root: str, trigger: dict | None = None):
    """Append distinct staged items to a Parquet sink; the sink's log makes each
    micro-batch land exactly once across restarts."""
    return (staged_distinct(stream).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_of(work_root, "disclosures"))
            .trigger(**(trigger or run_until_caught_up())).start(f"{work_root}/disclosures"))


def stream_disclosure_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the disclosure items and return the distinct staged rows emitted."""
    work = fresh_dir(spark, "stream")
    run_available(start_disclosure_dedupe(table_stream(spark, tables, "disclosure_items"), work))
    return spark.read.parquet(f"{work}/disclosures")


STREAM_DISCLOSURE_DEDUPE_SQL = STAGE_DISCLOSURES_SQL
