"""Pulls from the open-data portal and the disclosure search service.

The portal filters rows server-side, so only recent, relevant rows cross the network;
each pull counts its matches first and reads them in parallel offset slices. The
search service only pages forward, so its pages are read in parallel waves. Both land
what they fetch before anything is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.operators.filters import lookback_start
from civicflow.plans.params import DEFAULT, RunParams
from civicflow.sinks.publish import read_table_version, replace_table
from civicflow.sources.files import BUSINESS_LOCATION_SCHEMA, DISCLOSURE_ITEM_SCHEMA
from civicflow.sources.paged import read_numbered_pages, read_open_data

# The disclosure search request: one agency, no archived filings, all seven schedules,
# successful filers, any status, newest filing first, 500 items per page.
DISCLOSURE_SEARCH = {
    "aid": "SFO", "getArchived": False, "search": "",
    "searchSchedules": ["A1", "A2", "B", "C", "D", "E", "Comment"],
    "searchFilerName": "", "searchDepartment": "", "searchDepartmentId": "", "searchPosition": "",
    "searchFilerType": "SuccessfulFilers", "searchStatementType": None, "afterFilingDate": None,
    "beforeFilingDate": None, "startPeriodDate": None, "endPeriodDate": None, "searchStatus": "all",
    "sort": "filingDateDesc", "pageSize": 500,
}

REGISTRY_COLUMNS = [f.name for f in BUSINESS_LOCATION_SCHEMA.fields]
INSPECTION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                                  ["dba", "street_address_clean", "inspection_date"]])
SCHOOL_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ["school", "status", "latitude", "longitude", "street_address",
                                                  "analysis_neighborhood", "entity_type", "low_grade",
                                                  "high_grade", "phone"]],
    T.StructField("public_yesno", T.BooleanType())])


def registry_where(p: RunParams = DEFAULT) -> str:
    """Server-side filter for recent, still-active food locations."""
    start = lookback_start(p.run_date, p.business_lookback_months).isoformat()
    return (f"location_end_date IS NULL AND dba_start_date >= '{start}' AND dba_start_date <= "
            f"'{p.run_date.isoformat()}' AND (lic_code_description like '%{p.food_licence_keyword}%' "
            f"OR starts_with(self_reported_naics_code, '{p.food_industry_prefix}'))")


def inspections_where(p: RunParams = DEFAULT) -> str:
    """Server-side filter for inspections inside the lookback."""
    start = lookback_start(p.run_date, p.inspection_lookback_months).isoformat()
    return f"inspection_date >= '{start}' AND inspection_date <= '{p.run_date.isoformat()}'"


SCHOOLS_WHERE = "public_yesno = true AND status IN('Active', 'Pending')"


def pull_portal(spark: SparkSession, clients: dict, landing_root: str, p: RunParams = DEFAULT,
                max_rows: int | None = None) -> dict[str, DataFrame]:
    """Pull the registry, inspections and school directory with server-side filters.

    ``clients`` maps ``registry``, ``inspections`` and ``schools`` to page clients of
    the three datasets. An explicit ``max_rows`` makes a pull fail rather than truncate.
    """
    return {
        "registry": read_open_data(spark, clients["registry"], BUSINESS_LOCATION_SCHEMA, landing_root, "registry",
                                   select=REGISTRY_COLUMNS, where=registry_where(p), max_rows=max_rows),
        "inspections": read_open_data(spark, clients["inspections"], INSPECTION_SCHEMA, landing_root,
                                      "inspections", where=inspections_where(p), max_rows=max_rows),
        "schools": read_open_data(spark, clients["schools"], SCHOOL_SCHEMA, landing_root, "schools",
                                  where=SCHOOLS_WHERE, max_rows=max_rows),
    }


def fetch_disclosures(spark: SparkSession, client, landing_root: str, max_concurrency: int = 8) -> DataFrame:
    """Fetch every disclosure item page and land the items once for staging.

    Pages shift while they are read, so an item can arrive twice; staging removes
    the exact repeats. Returns the landed items (a committed table version).
    """
    items = read_numbered_pages(spark, client, DISCLOSURE_ITEM_SCHEMA, landing_root, "disclosure_pages",
                                params=DISCLOSURE_SEARCH, max_concurrency=max_concurrency)
    replace_table(items, landing_root, "disclosure_items")
    return read_table_version(spark, landing_root, "disclosure_items")
