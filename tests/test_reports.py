"""The reports on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from civicflow.plans import publishing, waitlists
from civicflow.sinks.publish import read_feed
from civicflow.sources.files import BUSINESS_LOCATION_SCHEMA, DISCLOSURE_ITEM_SCHEMA, PRIOR_SCHEMA

AUG = lambda day: dt.date(2026, 8, day)


def place(i, name, address, opened="2026-01-05", area="North", at=(-122.0, 37.0), ended=None):
    return i, name, address, None, None, opened, ended, (None, list(at)), "722", None, area


PLACES = [
    place("a", "Cafe Uno", "10 Oak Street, Ste 4"), place("b", " CAFE UNO", "20 Elm St."), place("c", "Bar", "5 Ash St", "2026-07-20", "South"),
    place("d", "Tea Hut", "7 Fir St", "2026-01-20"), place("e", "Tea Hut", "8 Fir St", at=()), place("f", None, "9 Fir St"),
    place("g", "Gone", "1 Fir St", ended="2026-02-01"), place("h", "Bar", "5 Ash St Suite 9", "2026-08-14", "South"),
]
INSPECTIONS = [
    ("1", "cafe uno", "10 OAK ST,", "2026-08-03", "Routine"), ("1", "cafe uno", "10 OAK ST,", "2026-08-03", "Routine"),
    ("2", "Cafe Uno", "20 Elm Street", "2026-03-05", "New"), ("3", "Cafe Uno", "20 Elm Street", "2026-08-05", "Routine"),
    ("4", "Bar", "5 Ash St", "2026-08-10", None), ("5", "Bar", "5 Ash St", "2026-08-10", "New Construction"),
    ("6", "Stranger", "1 Yew St", "2026-08-11", "New Ownership"), ("7", "Old", "2 Yew St", "2020-01-01", "New"), ("8", "Stall", None, "2026-08-12", None),
]
SCHOOLS = [("North ES", "1.0", "2.0", "1 Oak St"), ("North Children Center", "3.0", "4.0", None), ("South High", "5.0", "n/a", "2 Elm St"),
           ("West MS", "n/a", "n/a", "  "), ("East ES", "6.0", "7.0", "3 Fir St")]
SHEET = [  # school, grade, program code, waitlist, offers
    ("North Elementary", "K", "GE", "10", "4"), ("North Elementary", "K", "GE", "10", "4"), ("North Elementary", "1", "GE", "5", "1"),
    ("South", "K", "GE", "n/a", "2"), ("West", "6", "SP", "3", "0"), ("Nowhere", "K", "GE", "2", "1"), ("Orient", "K", "GE", "4", None)]
PRIOR = [("North Elementary", "K", "GE"), ("North Elementary", "K", "GE"), ("Closed", "K", "GE"), ("South", "1", "GE"), ("South", None, "GE")]


def item(i, filing, filer, schedule, content, filed="2026-08-01T10:00:00Z", year=2025, department="Port", archived=False, superseded=None):
    return i, filing, filer, department, None, schedule, year, filed, None, None, archived, superseded, content


ITEMS = [
    item("1", "f1", "Ann", "ScheduleD", '{"NameOfSource": "Acme", "Gifts": [{"Amount": 10}, {"Amount": "5"}]}'),
    item("1", "f1", "Ann", "ScheduleD", '{"NameOfSource": "Acme", "Gifts": [{"Amount": 10}, {"Amount": "5"}]}'),
    item("2", "f2", "Ann", "ScheduleD", '{"NameOfSource": "Acme", "Amount": 100}', "2026-08-14T23:00:00-07:00"),
    item("3", "f3", "Bo", "ScheduleD", '{"NameOfSource": "Acme"}', "2026-07-20T00:00:00", archived=True),
    item("4", "f3", "Bo", "ScheduleA1", '{"NameOfBusinessEntity": "Bolt", "Amount": 7}', "2026-07-16T11:00:00Z", superseded=True),
    item("5", "f4", None, "ScheduleD", '{"Amount": 1}', "2026-09-01T00:00:00Z", None, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = lambda *names: ", ".join(f"{name} string" for name in names)
    made = {
        "business_locations": (PLACES, BUSINESS_LOCATION_SCHEMA),
        "restaurant_inspections": (INSPECTIONS, texts("inspection_id", "dba", "street_address_clean", "inspection_date", "inspection_type")),
        "school_directory": ([(name, "Active", lat, lng, address, "Town", None, None, None, None, True) for name, lat, lng, address in SCHOOLS],
                             texts("school", "status", "latitude", "longitude", "street_address", "analysis_neighborhood", "entity_type", "low_grade", "high_grade", "phone") + ", public_yesno boolean"),
        "school_aliases": ([("Orient", "East ES")], texts("alias", "canonical")),
        "waitlist_sheet": ([(None, None, name, grade, code, code, count, count, offers, None) for name, grade, code, count, offers in SHEET],
                           texts("concat_key", "school_code", "school_name", "grade", "program_code", "program_name", "initial_waitlist", "current_waitlist", "offers_made", "offers_last_year")),
        "prior_waitlist_feed": ([(*key, 1, 1, "2026-08-08 12:00:00") for key in PRIOR],
                                texts("school", "grade", "program_code") + ", current_waitlist long, offers_made long, data_as_of string"),
        "disclosure_items": (ITEMS, DISCLOSURE_ITEM_SCHEMA),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


TIME = lambda *at: dt.datetime(2026, *at)


def test_school_map(spark, tables, scratch):
    mart = waitlists.school_waitlists(*waitlists._inputs(spark, tables), spark.createDataFrame([], PRIOR_SCHEMA))
    found = waitlists.publish_school_map(mart, scratch)
    assert sorted((r.name, r.lat, r.programs, r.current_waitlist) for r in found.collect()) == [
        ("North Elementary", 1.0, 2, 15), ("North Elementary", 3.0, 2, 15), ("Orient", 6.0, 1, 4), ("South", 5.0, 1, None)]
    ids = {r.id for r in found.collect()}
    assert len(ids) == 4
    other = mart.withColumn("current_waitlist", mart.current_waitlist + 1).where("grade = 'K'")
    assert {r.id for r in waitlists.publish_school_map(other, scratch).collect()} == ids  # the same while waitlists change
    assert waitlists.feed_store(spark, scratch, "school_map").latest().checks == {"rows without a place": 0}
    assert read_feed(spark, scratch, "school_map").count() == 4


def test_refresh_of_one_mart_leaves_the_others(spark, scratch):
    from dataclasses import replace

    from civicflow.plans.params import DEFAULT
    from tests.conftest import tables_dir

    tables = tables_dir("sf0.001")
    with pytest.raises(ValueError, match="no such mart"):
        publishing.weekly_refresh(spark, tables, scratch, marts=["city_jobs", "typo"])
    assert publishing.published_exports(spark, scratch).count() == 0
    first = {tuple(row) for row in publishing.weekly_refresh(spark, tables, scratch).collect()}
    publishing.weekly_refresh(spark, tables, scratch, replace(DEFAULT, as_of="2026-08-15 21:00:00"), marts=["city_jobs"])
    rows = publishing.published_exports(spark, scratch).collect()
    assert {tuple(row)[:3] for row in rows} == first and len(rows) == 5
    assert {row.mart: row.data_as_of.hour for row in rows} == {"open_restaurants": 12, "school_waitlists": 12, "disclosure_holdings": 12, "city_jobs": 21}
