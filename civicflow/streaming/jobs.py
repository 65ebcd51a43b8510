"""Job postings upserted by id as fetched postings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans.jobs import CITY_JOBS_DATASET_SQL, city_jobs
from civicflow.plans.params import DEFAULT, RunParams
from civicflow.session import fresh_dir
from civicflow.sinks.publish import read_table_version
from civicflow.streaming.common import batch_merger, checkpoint_of, run_available, run_until_caught_up, table_stream


def upsert_by_id(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Replace rows whose id arrives again; keep the rest. One row per id."""
    fresh = batch.dropDuplicates(["id"])
    if previous is None:
        return fresh
    return previous.join(fresh.select("id"), "id", "left_anti").unionByName(fresh)


def start_postings_upsert(stream: DataFrame, work_root: str, p: RunParams = DEFAULT, trigger: dict | None = None):
    """Stage and filter streamed postings, upserting them into the ``city_jobs`` table."""
    return (city_jobs(stream, p).writeStream
            .foreachBatch(batch_merger(work_root, "city_jobs", ["id"], upsert_by_id))
            .option("checkpointLocation", checkpoint_of(work_root, "city_jobs"))
            .trigger(**(trigger or run_until_caught_up())).start())


def stream_job_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the postings table into the upserted job table and return it."""
    work = fresh_dir(spark, "stream")
    run_available(start_postings_upsert(table_stream(spark, tables, "job_postings"), work))
    return read_table_version(spark, work, "city_jobs")


STREAM_JOB_POSTINGS_SQL = f"select distinct * from ({CITY_JOBS_DATASET_SQL}) j"
