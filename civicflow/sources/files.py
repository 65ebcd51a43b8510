"""Readers for landed files and for the last committed version of a published feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.sinks.publish import feed_store
from civicflow.sinks.writers import read_csv, read_json_array, read_sheet_csv

# Columns of the waitlist sheet, in sheet order (the sheet has no usable header).
SHEET_COLUMNS = ["concat_key", "school_code", "school_name", "grade", "program_code", "program_name",
                 "initial_waitlist", "current_waitlist", "offers_made", "offers_last_year"]

# Fields of a job posting as the postings service returns them.
JOB_POSTING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("refNumber", T.StringType()),
    T.StructField("releasedDate", T.StringType()),
    T.StructField("department", T.StructType([T.StructField("label", T.StringType())])),
    T.StructField("customField", T.ArrayType(T.StructType([
        T.StructField("fieldLabel", T.StringType()), T.StructField("valueLabel", T.StringType())]))),
])

# Fields of a disclosure schedule item as the search service returns them.
DISCLOSURE_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("filingId", T.StringType()),
    T.StructField("filerName", T.StringType()), T.StructField("departmentName", T.StringType()),
    T.StructField("positionName", T.StringType()), T.StructField("templateName", T.StringType()),
    T.StructField("year", T.LongType()), T.StructField("filingDate", T.StringType()),
    T.StructField("periodStart", T.StringType()), T.StructField("periodEnd", T.StringType()),
    T.StructField("isArchived", T.BooleanType()), T.StructField("isSuperceded", T.BooleanType()),
    T.StructField("content", T.StringType()),
])

# Columns of a registry location as the open-data portal returns them.
BUSINESS_LOCATION_SCHEMA = T.StructType([
    T.StructField("uniqueid", T.StringType()), T.StructField("dba_name", T.StringType()),
    T.StructField("full_business_address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("business_zip", T.StringType()), T.StructField("dba_start_date", T.StringType()),
    T.StructField("location_end_date", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("self_reported_naics_code", T.StringType()),
    T.StructField("lic_code_description", T.StringType()),
    T.StructField("neighborhoods_analysis_boundaries", T.StringType()),
])

# The published waitlist feed.
SCHOOL_WAITLISTS_SCHEMA = T.StructType([
    T.StructField("school", T.StringType()), T.StructField("grade", T.StringType()),
    T.StructField("program", T.StringType()), T.StructField("program_code", T.StringType()),
    T.StructField("initial_waitlist", T.IntegerType()), T.StructField("current_waitlist", T.IntegerType()),
    T.StructField("offers_made", T.IntegerType()), T.StructField("offers_last_year", T.IntegerType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("address", T.StringType()), T.StructField("neighborhood", T.StringType()),
    T.StructField("prior_waitlist", T.LongType()), T.StructField("prior_offers_made", T.LongType()),
    T.StructField("waitlist_change", T.LongType()), T.StructField("offers_change", T.LongType()),
    T.StructField("prior_data_as_of", T.TimestampNTZType()), T.StructField("data_as_of", T.TimestampNTZType()),
])

PRIOR_SCHEMA = T.StructType([
    T.StructField("school", T.StringType()), T.StructField("grade", T.StringType()),
    T.StructField("program_code", T.StringType()), T.StructField("prior_waitlist", T.LongType()),
    T.StructField("prior_offers_made", T.LongType()), T.StructField("prior_data_as_of", T.TimestampNTZType()),
])


def read_prior_snapshot(spark: SparkSession, publish_root: str, feed: str = "school_waitlists") -> DataFrame:
    """The prior snapshot: the last committed version of the published feed, staged.

    The rows are read from the Parquet copy in the feed's version. Before the
    first publish this is an empty table with the same columns and types. A version
    being written (not yet committed) is never visible.
    """
    from civicflow.plans.staging import stage_prior_waitlist

    store = feed_store(spark, publish_root, feed)
    latest = store.latest()
    if latest is None:
        return spark.createDataFrame([], PRIOR_SCHEMA)
    return stage_prior_waitlist(spark.read.schema(latest.schema).parquet(latest.path(store.root, "rows")))


def has_published(spark: SparkSession, publish_root: str, feed: str) -> bool:
    """Whether the feed has a committed version (no data is read)."""
    return feed_store(spark, publish_root, feed).latest() is not None


def read_waitlist_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The waitlist sheet exported as headerless CSV, as ten positional text columns."""
    return read_sheet_csv(spark, path, SHEET_COLUMNS)


__all__ = ["read_json_array", "read_csv", "read_sheet_csv", "read_prior_snapshot", "read_waitlist_sheet",
           "JOB_POSTING_SCHEMA", "DISCLOSURE_ITEM_SCHEMA", "BUSINESS_LOCATION_SCHEMA", "SHEET_COLUMNS",
           "SCHOOL_WAITLISTS_SCHEMA", "PRIOR_SCHEMA"]
