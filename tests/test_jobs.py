"""The four jobs on small hand-built tables. All names, addresses and ids are made up
for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from civicflow.plans.waitlists import publish_waitlists, school_waitlists
from civicflow.plans.staging import stage_prior_waitlist

INSPECTION_SCHEMA = "inspection_id string, dba string, street_address_clean string, inspection_date string"
PT = {"type": "Point", "coordinates": [-122.41, 37.77]}


def business(uid, name, addr, start="2026-03-01T00:00:00.000", end=None, point=PT, naics="722511",
             lic="RESTAURANT"):
    return (uid, name, addr, "SF", "94110", start, end, point, naics, lic, "Mission")


SHEET = "concat_key string, school_code string, school_name string, grade string, program_code string, " \
        "program_name string, initial_waitlist string, current_waitlist string, offers_made string, " \
        "offers_last_year string"
DIRECTORY = "school string, status string, latitude string, longitude string, street_address string, " \
            "analysis_neighborhood string, entity_type string, low_grade string, high_grade string, " \
            "phone string, public_yesno boolean"
PRIOR = "school string, grade string, program_code string, current_waitlist bigint, offers_made bigint, " \
        "data_as_of string"


def school(name, lat="37.7", public=True, status="Active"):
    return (name, status, lat, "-122.4", "1 School Rd", "Mission", "School", "K", "5", "555", public)


def waitlist_inputs(spark):
    sheet = spark.createDataFrame([
        ("Alamo ESKGE", "001", "Alamo ES", "", "GE", "Gen Ed", "12", "3", "1", "0"),
        ("Alamo ES1GE", "001", "Alamo ES", "1", "GE", "Gen Ed", "n/a", "2", "1", "0"),
        ("Alamo ES2GE", "001", "Alamo ES", "2", "GE", "Gen Ed", "5", "1", "1", "0"),
        ("HV MS6GE", "002", "HV MS", "6", "GE", "Gen Ed", "7", "0", "0", "0"),
        ("Pine ESKGE", "003", "Pine ES", "K", "GE", "Gen Ed", "9", "1", "0", "0"),
        ("Nowhere ESKGE", "004", "Nowhere ES", "K", "GE", "Gen Ed", "1", "1", "0", "0"),
        (None, None, "   ", None, None, None, None, None, None, None),
    ], SHEET)
    # The sheet columns are placed as concat_key, code, name, grade, program code, name and counts.
    sheet = sheet.select("concat_key", "school_code", "school_name", "grade", "program_code", "program_name",
                         F.col("initial_waitlist").alias("initial_waitlist"),
                         F.col("current_waitlist"), F.col("offers_made"), F.col("offers_last_year"))
    aliases = spark.createDataFrame([("HV MS", "Harbor View Middle"), ("Unused", "Nothing")],
                                    "alias string, canonical string")
    directory = spark.createDataFrame([school("Alamo Elementary"), school("Harbor View Middle"),
                                       school("Pine Elementary"), school("Pine Children Center"),
                                       school("Closed School", status="Closed"), school("Private ES", public=False)],
                                      DIRECTORY)
    return sheet, aliases, directory


def test_school_waitlists_worked_cases(spark):
    sheet, aliases, directory = waitlist_inputs(spark)
    # Columns in the sheet: initial, current, offers, last year; the worked cases use current and offers.
    sheet = sheet.select("concat_key", "school_code", "school_name", "grade", "program_code", "program_name",
                         F.lit("0").alias("initial_waitlist"), F.col("initial_waitlist").alias("current_waitlist"),
                         F.col("current_waitlist").alias("offers_made"), F.col("offers_last_year"))
    prior = spark.createDataFrame([
        ("Alamo ES", "K", "GE", 15, 1, "2026-08-08 05:00:00-07"),
        ("Alamo ES", "1", "GE", 4, 2, "2026-08-08 12:00:00"),
        ("Alamo ES", "2", "GE", None, None, "junk"),
        ("Alamo ES", "2", "GE", None, None, "junk"),
        ("Gone ES", "K", "GE", 3, 3, "2026-08-08 12:00:00"),
    ], PRIOR)
    rows = school_waitlists(sheet, aliases, directory, stage_prior_waitlist(prior)).collect()
    by = {}
    for r in rows:
        by.setdefault((r["school"], r["grade"]), []).append(r)
    assert set(by) == {("Alamo ES", "K"), ("Alamo ES", "1"), ("Alamo ES", "2"), ("HV MS", "6"), ("Pine ES", "K")}
    k = by[("Alamo ES", "K")][0]
    assert (k["waitlist_change"], k["offers_change"]) == (-3, 2)
    assert k["prior_data_as_of"] == dt.datetime(2026, 8, 8, 12, 0)
    one = by[("Alamo ES", "1")][0]
    assert (one["current_waitlist"], one["waitlist_change"], one["offers_change"]) == (None, None, 0)
    assert (by[("Alamo ES", "2")][0]["waitlist_change"], by[("Alamo ES", "2")][0]["offers_change"]) == (0, 0)
    assert len(by[("Pine ES", "K")]) == 2
    assert by[("HV MS", "6")][0]["waitlist_change"] == 0


def test_waitlists_three_runs_do_not_compound(spark, scratch):
    sheet, aliases, directory = waitlist_inputs(spark)
    first = publish_waitlists(spark, sheet, aliases, directory, scratch, "2026-08-15 12:00:00")
    assert first.count() == 6
    assert first.filter(F.col("prior_waitlist").isNotNull()).count() == 0
    lowered = sheet.withColumn("current_waitlist", F.when(F.col("school_name") == "Alamo ES", F.lit("0"))
                               .otherwise(F.col("current_waitlist")))
    second = publish_waitlists(spark, lowered, aliases, directory, scratch, "2026-08-22 12:00:00")
    assert second.count() == 6
    changed = {(r["school"], r["grade"]): r["waitlist_change"] for r in second.collect()}
    assert changed[("Alamo ES", "K")] == -3 and changed[("Pine ES", "K")] == 0
    third = publish_waitlists(spark, lowered, aliases, directory, scratch, "2026-08-29 12:00:00")
    assert third.count() == 6
    assert third.filter(F.col("waitlist_change") != 0).count() == 0
    assert {r["prior_data_as_of"] for r in third.collect()} == {dt.datetime(2026, 8, 22, 12, 0)}


def posting(pid, fields, dept="Ports", released="2026-08-01T10:00:00-07:00", name="Title"):
    return (pid, name, "REF1", released, {"label": dept} if dept is not None else None,
            [{"fieldLabel": k, "valueLabel": v} for k, v in fields] if fields is not None else None)


def test_command_line_refresh(spark, scratch, capsys):
    from civicflow.__main__ import main
    from tests.conftest import tables_dir

    assert main(["refresh", "--tables", tables_dir("sf0.001"), "--publish", f"{scratch}/published"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert {tuple(line.split("\t")[:2]) for line in lines} == {
        ("open_restaurants", "feed"), ("school_waitlists", "dataset"), ("school_waitlists", "feed"),
        ("disclosure_holdings", "dataset"), ("city_jobs", "dataset")}


def test_failed_feed_check_stops_only_that_publish(spark, scratch):
    from civicflow.plans.publishing import OPEN_RESTAURANTS, weekly_refresh
    from civicflow.session import read_table
    from civicflow.sinks.publish import feed_store
    from tests.conftest import tables_dir

    good, bad, root = f"{scratch}/good", f"{scratch}/bad", f"{scratch}/published"
    names = ["business_locations", "restaurant_inspections", "waitlist_sheet", "school_aliases",
             "school_directory", "prior_waitlist_feed", "disclosure_items", "job_postings"]
    for name in names:
        df = read_table(spark, tables_dir("sf0.001"), name)
        df.write.parquet(f"{good}/{name}.parquet")
        # The registry copied twice gives every opening a repeated id, which the feed must refuse.
        (df.unionAll(df) if name == "business_locations" else df).write.parquet(f"{bad}/{name}.parquet")
    first = {(r["mart"], r["target"]): r["rows"] for r in weekly_refresh(spark, good, root).collect()}
    assert first[(OPEN_RESTAURANTS, "feed")] > 0
    second = {(r["mart"], r["target"]): r["rows"] for r in weekly_refresh(spark, bad, root).collect()}
    assert (OPEN_RESTAURANTS, "feed") not in second
    assert {("city_jobs", "dataset"), ("disclosure_holdings", "dataset")} <= set(second)
    latest = feed_store(spark, root, OPEN_RESTAURANTS).latest()
    assert latest.version == 1 and latest.rows == first[(OPEN_RESTAURANTS, "feed")]
