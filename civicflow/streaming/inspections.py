"""First inspection per location, and newly confirmed openings, kept up to date as
inspections stream in (late and out-of-order rows included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import address_key, date_prefix, name_key
from civicflow.operators.filters import lookback_start, text_date_window, within_last_days, within_lookback
from civicflow.operators.joins import link_records
from civicflow.plans.params import DEFAULT, RunParams
from civicflow.plans.restaurants import located_businesses
from civicflow.session import fresh_dir, read_table
from civicflow.sinks.publish import read_table_version
from civicflow.streaming.common import (batch_merger, checkpoint_of, run_available, run_until_caught_up, table_stream,
                                       versioned_step)

KEYS = ["name_key", "addr_key"]


def keyed_inspections(stream: DataFrame, p: RunParams = DEFAULT) -> DataFrame:
    """Named, in-lookback inspections with their linkage keys, one row per inspection id.

    The de-duplication keeps one state entry per inspection id, so a repeated or
    replayed row is counted once however late it arrives.
    """
    inspected = date_prefix(F.col("inspection_date"))
    window = text_date_window(F.col("inspection_date"),
                              lookback_start(p.run_date, p.inspection_lookback_months), p.run_date)
    return (stream.filter(F.col("dba").isNotNull() & window
                          & within_lookback(inspected, p.run_date, p.inspection_lookback_months))
            .select("inspection_id", name_key(F.col("dba")).alias("name_key"),
                    address_key(F.col("street_address_clean")).alias("addr_key"),
                    inspected.alias("inspection_date"))
            .dropDuplicates(["inspection_id"]))


def merge_first(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of new inspections into the per-location table (min date, count)."""
    part = batch.groupBy(*KEYS).agg(F.min("inspection_date").alias("first_inspected"),
                                    F.count(F.lit(1)).alias("inspections"))
    if previous is None:
        return part
    return previous.unionByName(part).groupBy(*KEYS).agg(
        F.min("first_inspected").alias("first_inspected"), F.sum("inspections").alias("inspections"))


def openings_from(first: DataFrame, registry: DataFrame, p: RunParams = DEFAULT) -> DataFrame:
    """The openings mart from a maintained first-inspection table."""
    recent = first.filter(within_last_days(F.col("first_inspected"), p.run_date, p.first_inspection_window_days))
    linked = link_records(located_businesses(registry, p), recent.select(*KEYS, "first_inspected"), KEYS)
    return linked.select(
        F.col("uniqueid").alias("id"), F.col("dba_name").alias("name"),
        F.col("full_business_address").alias("address"), "neighborhood", "lat", "lng",
        "opened_date", "first_inspected", F.lit(p.as_of).cast("timestamp_ntz").alias("data_as_of"))


def start_first_inspections(stream: DataFrame, work_root: str, registry: DataFrame | None = None,
                            p: RunParams = DEFAULT, trigger: dict | None = None):
    """Start the maintenance query; with a registry it also refreshes the openings table
    after every batch. Tables live under ``work_root``; so does the checkpoint."""
    after = None
    if registry is not None:
        after = versioned_step(work_root, "open_restaurants", lambda first: openings_from(first, registry, p))
    merger = batch_merger(work_root, "first_inspections", KEYS, merge_first, after)
    return (keyed_inspections(stream, p).writeStream.foreachBatch(merger)
            .option("checkpointLocation", checkpoint_of(work_root, "first_inspections"))
            .trigger(**(trigger or run_until_caught_up())).start())


def stream_first_inspections(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the inspections table into a maintained first-inspection table."""
    work = fresh_dir(spark, "stream")
    run_available(start_first_inspections(table_stream(spark, tables, "restaurant_inspections"), work))
    return read_table_version(spark, work, "first_inspections")


def stream_new_openings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the inspections table and keep the openings mart current against the registry."""
    work = fresh_dir(spark, "stream")
    registry = read_table(spark, tables, "business_locations")
    run_available(start_first_inspections(table_stream(spark, tables, "restaurant_inspections"), work, registry))
    return read_table_version(spark, work, "open_restaurants")
