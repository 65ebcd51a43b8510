"""Checks, publishes and the weekly refresh across the four marts.

Each mart is built once, written once to the shared folder, and every check and
export reads that written copy, so no mart is recomputed per check or per target.
A failed enforced check stops that mart's publish; the last committed version stays
what readers see.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.joins import conflicting_keys
from civicflow.operators.quality import check_feed, check_not_null, check_unique, count_nulls, feed_gate
from civicflow.plans import disclosures, jobs, restaurants, waitlists
from civicflow.plans.params import DEFAULT, RunParams
from civicflow.plans.staging import is_recent_business, is_recent_inspection, stage_disclosures
from civicflow.session import fresh_dir, read_table
from civicflow.sinks.publish import (CheckFailed, Published, SchemaChangeError, dataset_store, feed_store, publish_dataset, publish_feed,
                                     read_published, read_table_version, refuse_type_changes, repeated_keys, replace_table)
from civicflow.sinks.writers import written_once
from civicflow.sources.files import has_published, read_prior_snapshot

OPEN_RESTAURANTS = "open_restaurants"
#: The exports of each mart.
TARGETS = {OPEN_RESTAURANTS: ["feed"], "school_waitlists": ["dataset", "feed"], "disclosure_holdings": ["dataset"], "city_jobs": ["dataset"]}
log = logging.getLogger(__name__)


def enforce_feed_checks(mart: DataFrame, feed: str, required: list[str]) -> None:
    """Stop a feed publish on NULLs in required columns, repeated ids or contract breaks.

    All checks share one pass over the written mart.
    """
    failed = feed_gate(mart, feed, required)
    if failed:
        raise CheckFailed(f"{feed}: failed checks {', '.join(failed)}")


def publish_open_restaurants(spark: SparkSession, registry: DataFrame, inspections: DataFrame,
                             publish_root: str, p: RunParams = DEFAULT) -> Published:
    """Build the openings mart, enforce its checks and publish ``feeds/open_restaurants.json``."""
    with written_once(restaurants.open_restaurants(registry, inspections, p), "open-restaurants-mart") as mart:
        enforce_feed_checks(mart, OPEN_RESTAURANTS, ["id", "name", "lat", "lng"])
        return publish_feed(mart, publish_root, OPEN_RESTAURANTS, as_of=p.as_of)


# ---------------------------------------------------------------- queries

def open_restaurants_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the openings feed into a new store; returns the rows read back from it."""
    root = fresh_dir(spark, "publish")
    published = publish_open_restaurants(spark, read_table(spark, tables, "business_locations"),
                                         read_table(spark, tables, "restaurant_inspections"), root)
    return read_published(spark, feed_store(spark, root, OPEN_RESTAURANTS), published.commit, "feed")


def json_feed_export(spark: SparkSession, tables: str) -> DataFrame:
    """The openings mart written as one JSON array file and parsed back with its types."""
    root = fresh_dir(spark, "publish")
    with written_once(restaurants.open_restaurants_mart(spark, tables), "open-restaurants-mart") as mart:
        published = publish_feed(mart, root, OPEN_RESTAURANTS)
    return read_published(spark, feed_store(spark, root, OPEN_RESTAURANTS), published.commit, "feed")


def not_null_check(spark: SparkSession, tables: str) -> DataFrame:
    """NULL counts of the declared not-null columns; an empty result passes."""
    registry = read_table(spark, tables, "business_locations")
    inspections = read_table(spark, tables, "restaurant_inspections")
    # a source and what is staged from it are counted in one scan
    businesses = count_nulls(registry, [
        ("business_locations", "dba_name", F.col("dba_name").isNull()),
        ("stage_businesses", "uniqueid", F.col("uniqueid").isNull() & is_recent_business(registry))])
    inspected = count_nulls(inspections, [
        ("restaurant_inspections", "dba", F.col("dba").isNull()),
        ("stage_inspections", "business_name", F.col("dba").isNull() & is_recent_inspection())])
    mart = check_not_null(restaurants.open_restaurants(registry, inspections), ["id", "name", "lat", "lng"], OPEN_RESTAURANTS)
    return businesses.unionByName(inspected).unionByName(mart)


def uniqueness_check(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated key values of the marts that declare a key; an empty result passes."""
    marts = [
        (restaurants.open_restaurants_mart(spark, tables), "id", OPEN_RESTAURANTS),
        (disclosures.disclosure_holdings_mart(spark, tables), "transaction_id", "disclosure_holdings"),
        (jobs.city_jobs_mart(spark, tables), "id", "city_jobs"),
    ]
    out = None
    for df, key, name in marts:
        r = check_unique(df, key, name)
        out = r if out is None else out.unionByName(r)
    return out


def feed_contract_check(spark: SparkSession, tables: str) -> DataFrame:
    """Feed-contract violations of both published feeds."""
    return check_feed(restaurants.open_restaurants_mart(spark, tables), OPEN_RESTAURANTS).unionByName(
        check_feed(waitlists.school_waitlists_mart(spark, tables), "school_waitlists"))


FEED_CONTRACT_CHECK_SQL = """
select * from (values ('school_waitlists', 'id_present'), ('school_waitlists', 'name_present')) t(feed, rule)
"""


def weekly_refresh(spark: SparkSession, tables: str, publish_root: str, p: RunParams = DEFAULT,
                   concurrency: int = 4, marts: list[str] | None = None) -> DataFrame:
    """Build and publish the four marts, or those named, with one shared ``as_of``.

    The marts are independent, so they are built and published concurrently (Spark
    runs jobs submitted from several threads side by side). Returns one row per export
    (mart, target, rows), the row count observed while writing. A mart whose enforced
    checks fail (NULL or repeated ids in the openings feed, conflicting prior waitlist
    rows), or whose published column types would change, is not published and has no row:
    the log says why, its last committed version stays readable and the other marts still publish.
    """
    from concurrent.futures import ThreadPoolExecutor

    from civicflow.plans.staging import stage_prior_waitlist

    t = {n: read_table(spark, tables, n) for n in [
        "business_locations", "restaurant_inspections", "waitlist_sheet", "school_aliases",
        "school_directory", "prior_waitlist_feed", "disclosure_items", "job_postings"]}

    def openings() -> list[tuple[str, str, int]]:
        pub = publish_open_restaurants(spark, t["business_locations"], t["restaurant_inspections"], publish_root, p)
        return [(OPEN_RESTAURANTS, "feed", pub.rows)]

    def school_waitlists() -> list[tuple[str, str, int]]:
        if has_published(spark, publish_root, waitlists.FEED_NAME):
            prior = read_prior_snapshot(spark, publish_root, waitlists.FEED_NAME)
        else:
            prior = stage_prior_waitlist(t["prior_waitlist_feed"])
        conflicts = conflicting_keys(prior, waitlists.PRIOR_KEYS)
        if conflicts:
            raise CheckFailed(f"prior snapshot has {conflicts} keys with conflicting rows")
        mart_plan = waitlists.school_waitlists(t["waitlist_sheet"], t["school_aliases"], t["school_directory"],
                                               prior, p.as_of)
        with written_once(mart_plan, "school-waitlists-mart") as mart:
            violations = {"feed contract violations": [r["rule"] for r in check_feed(mart, "school_waitlists")
                                                       .collect()]}
            refuse_type_changes(mart, feed_store(spark, publish_root, waitlists.FEED_NAME), waitlists.FEED_NAME)
            return [("school_waitlists", "dataset", publish_dataset(mart, publish_root, "school_waitlists", as_of=p.as_of).rows),
                    ("school_waitlists", "feed",
                     publish_feed(mart, publish_root, "school_waitlists", checks=violations, as_of=p.as_of).rows)]

    def holdings() -> list[tuple[str, str, int]]:
        with written_once(disclosures.disclosure_holdings(t["disclosure_items"], p.as_of),
                          "disclosure-holdings-mart") as mart:
            return [("disclosure_holdings", "dataset",
                     publish_dataset(mart, publish_root, "disclosure_holdings", "transaction_id",
                                     checks=repeated_keys(mart, "transaction_id"), as_of=p.as_of).rows)]

    def city_jobs() -> list[tuple[str, str, int]]:
        with written_once(jobs.city_jobs(t["job_postings"], p), "city-jobs-mart") as mart:
            return [("city_jobs", "dataset",
                     publish_dataset(mart, publish_root, "city_jobs", "id", checks=repeated_keys(mart, "id"), as_of=p.as_of).rows)]

    jobs_by_mart = {OPEN_RESTAURANTS: openings, "school_waitlists": school_waitlists,
                    "disclosure_holdings": holdings, "city_jobs": city_jobs}
    unknown = set(marts or ()) - set(jobs_by_mart)
    if unknown:
        raise ValueError(f"no such mart: {', '.join(sorted(unknown))}")

    def publish(name: str, job) -> list[tuple[str, str, int]]:
        try:
            return job()
        except (CheckFailed, SchemaChangeError) as reason:  # nothing was written; the other marts go on
            log.warning("%s was not published: %s", name, reason)
            return []

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = [pool.submit(publish, name, job) for name, job in jobs_by_mart.items() if not marts or name in marts]
        rows = [row for f in futures for row in f.result()]
    return spark.createDataFrame(rows, "mart string, target string, rows bigint")


def published_exports(spark: SparkSession, publish_root: str) -> DataFrame:
    """Every export that has a published version: mart, target, rows, and the publish time of
    the run that wrote it."""
    rows = []
    for mart, targets in TARGETS.items():
        for target in targets:
            latest = (feed_store if target == "feed" else dataset_store)(spark, publish_root, mart).latest()
            if latest:
                rows.append((mart, target, latest.rows, latest.as_of))
    return spark.createDataFrame(rows, "mart string, target string, rows bigint, data_as_of string").withColumn(
        "data_as_of", F.col("data_as_of").cast("timestamp_ntz"))


def refresh_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One weekly refresh into a new publish root, reporting each export's row count."""
    return weekly_refresh(spark, tables, fresh_dir(spark, "publish"))


def selected_mart_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """A full refresh, then one of the job postings alone, as on the afternoon of the same
    day; returns what is published afterwards."""
    root = fresh_dir(spark, "publish")
    weekly_refresh(spark, tables, root)
    weekly_refresh(spark, tables, root, replace(DEFAULT, as_of="2026-08-15 21:00:00"), marts=["city_jobs"])
    return published_exports(spark, root)


def materialize_table(spark: SparkSession, tables: str) -> DataFrame:
    """Write staged disclosures as a table, replace it from a query that reads it, read it back."""
    root = fresh_dir(spark, "warehouse")
    replace_table(stage_disclosures(read_table(spark, tables, "disclosure_items")), root, "stg_disclosures")
    replace_table(read_table_version(spark, root, "stg_disclosures"), root, "stg_disclosures")
    return read_table_version(spark, root, "stg_disclosures")


def land_disclosures(spark: SparkSession, items: DataFrame, landing_root: str) -> DataFrame:
    """Land fetched items once as a committed table version and return the landed rows.

    A restarted landing writes a fresh version and commits it; an attempt that died
    before its commit is never visible, so readers see exactly one copy of each row.
    """
    replace_table(items, landing_root, "disclosure_items")
    return read_table_version(spark, landing_root, "disclosure_items")


def disclosure_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land the fetched disclosure items as a table and read them back."""
    return land_disclosures(spark, read_table(spark, tables, "disclosure_items"), fresh_dir(spark, "landing"))


DISCLOSURE_LANDING_SQL = "select * from disclosure_items"
