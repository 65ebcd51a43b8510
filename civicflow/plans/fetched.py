"""Jobs on what was fetched from the search and open-data services: recorded answers in,
landed items and rebuilt feeds out.

Each agency has its own search and each portal its own datasets. Their answers are put
together; a portal whose slices leave a gap is held back from the feeds that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import name_key
from civicflow.operators.aggregates import dedupe_exact
from civicflow.plans.disclosures import extracted_fields, with_parsed_content
from civicflow.plans.portal import INSPECTION_SCHEMA, SCHOOL_SCHEMA
from civicflow.plans.publishing import publish_open_restaurants
from civicflow.plans.waitlists import publish_waitlists
from civicflow.session import fresh_dir, read_table
from civicflow.sinks.publish import CheckFailed, read_table_version, replace_table
from civicflow.sinks.writers import materialize
from civicflow.sources.files import BUSINESS_LOCATION_SCHEMA, DISCLOSURE_ITEM_SCHEMA
from civicflow.sources.recorded import land_pages, land_slices, page_gaps, page_items, slice_coverage, slice_rows

DATASETS = {"businesses": BUSINESS_LOCATION_SCHEMA, "inspections": INSPECTION_SCHEMA, "schools": SCHOOL_SCHEMA}


def fetched_disclosures(answers: DataFrame, landing_root: str) -> DataFrame:
    """The distinct items of all agencies' searches with their ``agency``, landed as a table.

    An agency with a missing page keeps its other items; :func:`incomplete_searches` names it.
    """
    pages = land_pages(answers, DISCLOSURE_ITEM_SCHEMA, landing_root, "agency", "disclosure_pages")
    replace_table(dedupe_exact(page_items(pages).withColumnRenamed("source", "agency")), landing_root, "disclosure_items")
    return read_table_version(answers.sparkSession, landing_root, "disclosure_items")


def incomplete_searches(answers: DataFrame, landing_root: str) -> DataFrame:
    """Agencies of whose search some page was never answered in full."""
    pages = land_pages(answers, DISCLOSURE_ITEM_SCHEMA, landing_root, "agency", "disclosure_pages")
    return page_gaps(answers, pages, "agency").withColumnRenamed("source", "agency")


def yearly_changes(items: DataFrame) -> DataFrame:
    """The entities that a filer newly names in a year, still names, or no longer names,
    compared with the year before. Both years must have been reported.

    Years are compared by moving each one up by one, so two aggregations on distinct rows
    take the place of a join of all years with all years.
    """
    current = ~F.coalesce("isArchived", F.lit(False)) & ~F.coalesce("isSuperceded", F.lit(False))
    named = with_parsed_content(items.where(current & F.col("filerName").isNotNull() & F.col("year").isNotNull())).select(
        "agency", F.col("filerName").alias("filer_name"), "year", name_key(extracted_fields()["entity_or_source"]).alias("entity")).distinct()

    def in_either(rows: DataFrame, key: list[str]) -> DataFrame:
        role = lambda year, now: F.struct(year.alias("year"), F.lit(now).alias("now"))
        years = rows.select(*key, F.explode(F.array(role(F.col("year"), True), role(F.col("year") + 1, False))).alias("y"))
        return years.groupBy(*key, F.col("y.year").alias("year")).agg(F.max("y.now").alias("now"), F.max(~F.col("y.now")).alias("before"))

    filer = ["agency", "filer_name"]
    reported = in_either(named.select(*filer, "year").distinct(), filer).where("now and before").select(*filer, "year")
    changes = in_either(named.where(F.col("entity") != ""), [*filer, "entity"])
    change = F.when(~F.col("before"), "new").when(F.col("now"), "kept").otherwise("dropped")
    return changes.join(reported, [*filer, "year"], "left_semi").select(*filer, "year", "entity", change.alias("change"))


# ---------------------------------------------------------------- queries

def live_disclosure_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Land the disclosure items of all recorded search pages."""
    return fetched_disclosures(read_table(spark, tables, "disclosure_responses"), fresh_dir(spark, "landing"))


def disclosure_fetch_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Searches that have to be fetched again, and from which page."""
    return incomplete_searches(read_table(spark, tables, "disclosure_responses"), fresh_dir(spark, "landing"))


def holdings_year_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Interests that officials newly report, keep or no longer report."""
    return yearly_changes(live_disclosure_fetch(spark, tables))


def live_open_data_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild both feeds from the recorded portal answers.

    One row for each published feed: its rows, and the portals held back because an answer
    is missing.
    """
    answers, landing, root = read_table(spark, tables, "portal_responses"), fresh_dir(spark, "landing"), fresh_dir(spark, "publish")
    slices, used, gaps = {}, {}, {}
    for dataset, schema in DATASETS.items():
        own = answers.where(F.col("dataset") == dataset)
        slices[dataset] = land_slices(own, schema, landing, "portal", dataset)
        found = zip((used, gaps), ("used", "gaps"), slice_coverage(own, slices[dataset], "portal"))
        for known, name, rows in found:
            known[dataset] = materialize(rows, f"{landing}/{dataset}-{name}")

    def pulled(datasets: list[str]) -> tuple[list[DataFrame], list[str]]:
        """The rows of portals that have all of ``datasets``, and the names of the others."""
        worst = None
        for dataset in datasets:
            worst = gaps[dataset] if worst is None else worst.union(gaps[dataset])
        coverage = worst.groupBy("source").agg(F.min("first_missing").alias("first_missing"))
        held = sorted(row["source"] for row in coverage.where("first_missing is not null").select("source").collect())
        return [slice_rows(slices[d], used[d], coverage).drop("source") for d in datasets], held

    rows = []
    (registry, inspections), held = pulled(["businesses", "inspections"])
    try:
        rows.append(("open_restaurants", "feed", publish_open_restaurants(spark, registry, inspections, root).rows, held))
    except CheckFailed:
        pass  # the feed keeps its last version
    (schools,), held = pulled(["schools"])
    try:
        waitlists = publish_waitlists(spark, read_table(spark, tables, "waitlist_sheet"), read_table(spark, tables, "school_aliases"), schools,
                                      root, bootstrap_prior=read_table(spark, tables, "prior_waitlist_feed"))
        rows.append(("school_waitlists", "feed", waitlists.count(), held))
    except CheckFailed:
        pass
    return spark.createDataFrame(rows, "mart string, target string, rows bigint, portals_held_back array<string>")
