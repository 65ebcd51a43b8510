"""Staging relations: each renames, casts and filters one raw source.

They take DataFrames and do no I/O, so Catalyst fuses them into whatever reads them:
filters reach the Parquet scan and unused columns are never read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import (address_key, attribute, date_prefix, label_code, lenient_double,
                                 lenient_int, name_key, point_lng_lat, recover_field, school_name_key,
                                 to_utc_naive)
from civicflow.operators.filters import (active_in_category, conform, flag_and_status, lookback_start,
                                         require_non_blank, text_date_window, within_lookback)
from civicflow.operators.joins import apply_aliases
from civicflow.plans.params import DEFAULT, OPEN_SCHOOL_STATUSES, RunParams


def food_business_filter(raw: DataFrame, p: RunParams = DEFAULT):
    return active_in_category(F.col("location_end_date"), F.col("lic_code_description"),
                              p.food_licence_keyword, F.col("self_reported_naics_code"),
                              p.food_industry_prefix)


def is_recent_business(raw: DataFrame, run_date: date = DEFAULT.run_date,
                       months: int = DEFAULT.business_lookback_months, p: RunParams = DEFAULT) -> Column:
    """Whether a raw location is an active food business opened inside the lookback."""
    window = text_date_window(F.col("dba_start_date"), lookback_start(run_date, months), run_date)
    return window & food_business_filter(raw, p) & within_lookback(date_prefix(F.col("dba_start_date")), run_date, months)


def is_recent_inspection(run_date: date = DEFAULT.run_date, months: int = DEFAULT.inspection_lookback_months) -> Column:
    """Whether a raw inspection has a name and a date inside the lookback."""
    window = text_date_window(F.col("inspection_date"), lookback_start(run_date, months), run_date)
    return F.col("dba").isNotNull() & window & within_lookback(date_prefix(F.col("inspection_date")), run_date, months)


def stage_businesses(raw: DataFrame, run_date: date = DEFAULT.run_date,
                     months: int = DEFAULT.business_lookback_months, p: RunParams = DEFAULT) -> DataFrame:
    """Recent, still-active food-business locations with opening date and coordinates."""
    opened = date_prefix(F.col("dba_start_date"))
    lng, lat = point_lng_lat(F.col("location"))
    return (raw.filter(is_recent_business(raw, run_date, months, p))
            .select("uniqueid", "dba_name", "full_business_address", "city", "business_zip",
                    F.col("neighborhoods_analysis_boundaries").alias("neighborhood"),
                    opened.alias("opened_date"), lng.alias("lng"), lat.alias("lat")))


def stage_inspections(raw: DataFrame, run_date: date = DEFAULT.run_date,
                      months: int = DEFAULT.inspection_lookback_months) -> DataFrame:
    """Named inspections dated inside the lookback (future-dated junk dropped)."""
    return (raw.filter(is_recent_inspection(run_date, months))
            .select(F.col("dba").alias("business_name"),
                    F.col("street_address_clean").alias("business_address"),
                    date_prefix(F.col("inspection_date")).alias("inspection_date")))


def stage_schools(raw: DataFrame) -> DataFrame:
    """Public, active or pending schools with coordinate text, plus the name key.

    The coordinate filter looks at the raw text, so ``'n/a'`` survives as a NULL.
    """
    keep = (flag_and_status(F.col("public_yesno"), F.col("status"), OPEN_SCHOOL_STATUSES)
            & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return raw.filter(keep).select(
        "school", lenient_double(F.col("latitude")).alias("lat"),
        lenient_double(F.col("longitude")).alias("lng"),
        F.col("street_address").alias("address"), F.col("analysis_neighborhood").alias("neighborhood"),
        "entity_type", "low_grade", "high_grade", "phone", school_name_key(F.col("school")).alias("name_key"))


COUNT_COLUMNS = ["initial_waitlist", "current_waitlist", "offers_made", "offers_last_year"]


def stage_waitlist(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Waitlist sheet rows: blank names dropped, names aliased to the directory spelling,
    blank grades recovered from the concatenated key, counts cast, name key built.

    The published school name stays the sheet's own (unaliased) spelling.
    """
    named = require_non_blank(raw, "school_name")
    aliased = apply_aliases(named, "school_name", aliases, "__aliased")
    return aliased.select(
        "school_code", "school_name",
        recover_field(F.col("grade"), F.col("concat_key"), F.col("school_name"),
                      F.col("program_code")).alias("grade"),
        "program_code", "program_name",
        *[lenient_int(F.col(c)).alias(c) for c in COUNT_COLUMNS],
        school_name_key(F.col("__aliased")).alias("name_key"))


def stage_prior_waitlist(feed: DataFrame) -> DataFrame:
    """The last published waitlist feed as prior measures keyed by school, grade, code."""
    return feed.select(
        "school", "grade", "program_code",
        F.col("current_waitlist").cast("bigint").alias("prior_waitlist"),
        F.col("offers_made").cast("bigint").alias("prior_offers_made"),
        to_utc_naive(F.col("data_as_of").cast("string"), strict=False).alias("prior_data_as_of"))


# Published names of the fetched disclosure item fields, in published order.
DISCLOSURE_NAMES = {
    "id": "transaction_id", "filingId": "filing_id", "filerName": "filer_name",
    "departmentName": "department", "positionName": "position", "templateName": "schedule_code",
    "year": "year", "filingDate": "filing_date", "periodStart": "period_start", "periodEnd": "period_end",
    "isArchived": "is_archived", "isSuperceded": "is_superseded",
}


def conform_disclosures(raw: DataFrame) -> DataFrame:
    """Fetched disclosure items under published names, times still text, content dropped."""
    return conform(raw, DISCLOSURE_NAMES)


def stage_disclosures(raw: DataFrame) -> DataFrame:
    """Disclosure items renamed, times converted to UTC, exact repeats removed.

    Items sharing an id but differing anywhere (content included) all stay. The raw
    JSON is de-duplicated as text, before anything parses it.
    """
    return raw.select(
        F.col("id").alias("transaction_id"), F.col("filingId").alias("filing_id"),
        F.col("filerName").alias("filer_name"), F.col("departmentName").alias("department"),
        F.col("positionName").alias("position"), F.col("templateName").alias("schedule_code"),
        "year",
        to_utc_naive(F.col("filingDate")).alias("filing_date"),
        to_utc_naive(F.col("periodStart")).alias("period_start"),
        to_utc_naive(F.col("periodEnd")).alias("period_end"),
        F.col("isArchived").alias("is_archived"), F.col("isSuperceded").alias("is_superseded"),
        "content").distinct()


def posting_attributes(raw: DataFrame) -> DataFrame:
    """Class label, fill type and department attribute of each posting."""
    fields = F.col("customField")
    return raw.select("id", attribute(fields, "Job Code and Title").alias("job_code_and_title"),
                      attribute(fields, "Fill Type").alias("fill_type"),
                      attribute(fields, "Department").alias("department_attr"))


def stage_jobs(raw: DataFrame, url_base: str = DEFAULT.job_url_base) -> DataFrame:
    """Nested postings flattened to nine columns, with class code, URL and UTC release time."""
    fields = F.col("customField")
    job_id = F.coalesce(F.col("id"), F.lit(""))
    class_label = attribute(fields, "Job Code and Title")
    dept_attr = attribute(fields, "Department")
    return raw.select(
        job_id.alias("id"),
        F.coalesce(F.col("name"), F.lit("")).alias("title"),
        F.concat(F.lit(url_base.rstrip("/") + "/"), job_id).alias("url"),
        label_code(class_label).alias("class_code"),
        class_label.alias("class_label"),
        attribute(fields, "Fill Type").alias("employment_type"),
        F.when(dept_attr != "", dept_attr).otherwise(
            F.coalesce(F.col("department.label"), F.lit(""))).alias("department"),
        F.coalesce(F.col("refNumber"), F.lit("")).alias("ref_num"),
        to_utc_naive(F.col("releasedDate"), strict=False).alias("released_date"))


def with_link_keys(df: DataFrame, name_col: str, address_col: str) -> DataFrame:
    """Add the linkage keys: ``name_key`` (trimmed, lowercased) and ``addr_key``."""
    return df.withColumn("name_key", name_key(F.col(name_col))).withColumn(
        "addr_key", address_key(F.col(address_col)))
