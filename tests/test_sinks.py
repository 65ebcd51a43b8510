"""Round trips and versioned publishing: NULL against '', quotes, newlines, zero rows,
partial versions, refused type changes, create-or-replace identity."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from civicflow.sinks.publish import (SchemaChangeError, dataset_store, publish_dataset, publish_feed,
                                     publish_or_report, read_dataset, read_feed, read_table_version,
                                     replace_table)
from civicflow.sinks.writers import read_csv, read_json_array, read_sheet_csv, write_csv, write_json_array
from civicflow.sources.files import PRIOR_SCHEMA, read_prior_snapshot

# Made-up rows for the test, with the awkward values a writer must keep apart.
SCHEMA = "a string, b string, n int, x double, d date, t timestamp_ntz"
ROWS = [
    (None, "", 1, 1.5, dt.date(2026, 8, 1), dt.datetime(2026, 8, 15, 12, 0)),
    ("  pad ", 'q"uote', None, None, None, dt.datetime(2026, 8, 1, 17, 0, 0, 959000)),
    ("a,b", "line\nbreak", -3, 12345678.5, dt.date(2024, 2, 29), None),
    ("ünï ☃ 漢字", "", 0, 0.0, dt.date(1999, 12, 31), dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def same(df, rows):
    return sorted(map(repr, (tuple(r) for r in df.collect()))) == sorted(map(repr, rows))


def test_csv_round_trip_keeps_null_apart_from_empty(spark, scratch):
    df = frame(spark)
    assert write_csv(df, f"{scratch}/c") == len(ROWS)
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/c/part-*")))
    assert '"q""uote"' in text and ',"",' in text and "2026-08-15 12:00:00\n" in text
    assert same(read_csv(spark, f"{scratch}/c", df.schema), ROWS)


def test_json_feed_is_one_array_with_explicit_nulls(spark, scratch):
    df = frame(spark)
    assert write_json_array(df, f"{scratch}/j") == len(ROWS)
    files = glob.glob(f"{scratch}/j/part-*")
    assert len(files) == 1
    parsed = json.loads(open(files[0]).read())
    assert len(parsed) == len(ROWS) and all(len(o) == 6 for o in parsed)
    assert any(o["a"] is None for o in parsed)
    assert {o["t"] for o in parsed} >= {"2026-08-15 12:00:00", "2026-08-01 17:00:00.959"}
    assert same(read_json_array(spark, f"{scratch}/j", df.schema), ROWS)


def test_json_feed_of_zero_rows_is_empty_array(spark, scratch):
    assert write_json_array(frame(spark).limit(0), f"{scratch}/e") == 0
    texts = [open(p).read().strip() for p in glob.glob(f"{scratch}/e/part-*")]
    assert texts == ["[]"]
    assert read_json_array(spark, f"{scratch}/e", frame(spark).schema).count() == 0


def test_multi_file_json_arrays_are_each_valid(spark, scratch):
    df = frame(spark).repartition(3)
    write_json_array(df, f"{scratch}/m", single_file=False)
    total = 0
    for p in glob.glob(f"{scratch}/m/part-*"):
        total += len(json.loads(open(p).read()))
    assert total == len(ROWS)


def test_sheet_csv_reads_positionally_and_empty_as_null(spark, scratch):
    os.makedirs(f"{scratch}/s")
    with open(f"{scratch}/s/sheet.csv", "w") as f:
        f.write('Alamo ESKGE,007,Alamo ES,,GE,"General, Ed",12, 3 ,"",n/a\n')
        f.write('"Q ""x""",010,"Multi\nLine",K,GE,x,1,2,3,4\n')
    cols = ["concat_key", "school_code", "school_name", "grade", "program_code", "program_name",
            "initial_waitlist", "current_waitlist", "offers_made", "offers_last_year"]
    rows = [tuple(r) for r in read_sheet_csv(spark, f"{scratch}/s", cols).collect()]
    assert rows[0] == ("Alamo ESKGE", "007", "Alamo ES", None, "GE", "General, Ed", "12", " 3 ", None, "n/a")
    assert rows[1][0] == 'Q "x"' and rows[1][2] == "Multi\nLine"


def test_publish_create_then_replace_keeps_identity(spark, scratch):
    publish_dataset(frame(spark, ROWS[:2]), scratch, "demo_items", primary_key="a")
    publish_dataset(frame(spark, ROWS), scratch, "demo_items", primary_key="ignored")
    latest = dataset_store(spark, scratch, "demo_items").latest()
    assert (latest.version, latest.title, latest.primary_key, latest.rows) == (2, "Demo Items", "a", 4)
    assert same(read_dataset(spark, scratch, "demo_items"), ROWS)


def test_type_change_is_refused_and_old_version_stays(spark, scratch):
    publish_dataset(frame(spark), scratch, "demo", primary_key="a")
    changed = frame(spark).withColumn("n", F.col("n").cast("string")).withColumn("extra", F.lit("x"))
    with pytest.raises(SchemaChangeError):
        publish_dataset(changed, scratch, "demo")
    report = publish_or_report(changed, scratch, "demo").collect()
    assert [tuple(r) for r in report] == [("demo", "n", "int", "string")]
    assert dataset_store(spark, scratch, "demo").latest().version == 1
    assert same(read_dataset(spark, scratch, "demo"), ROWS)


def test_uncommitted_version_is_invisible(spark, scratch):
    publish_feed(frame(spark), scratch, "f")
    store = __import__("civicflow.sinks.publish", fromlist=["feed_store"]).feed_store(spark, scratch, "f")
    partial = store.new_data_dir(store.next_version())
    write_json_array(frame(spark, ROWS[:1]), store.data_path(partial, "feeds/f.json"))
    assert same(read_feed(spark, scratch, "f"), ROWS)


def test_prior_snapshot_before_first_publish_is_empty_and_typed(spark, scratch):
    prior = read_prior_snapshot(spark, scratch)
    assert prior.count() == 0 and prior.schema == PRIOR_SCHEMA


def test_replace_table_from_a_query_reading_it(spark, scratch):
    replace_table(frame(spark), scratch, "t")
    current = read_table_version(spark, scratch, "t")
    replace_table(current.filter(F.col("n").isNotNull()), scratch, "t")
    assert read_table_version(spark, scratch, "t").count() == 3
    replace_table(read_table_version(spark, scratch, "t"), scratch, "t")
    assert read_table_version(spark, scratch, "t").count() == 3


def test_published_feed_is_one_named_file(spark, scratch):
    from civicflow.sinks.publish import feed_store

    publish_feed(frame(spark), scratch, "demo_feed")
    store = feed_store(spark, scratch, "demo_feed")
    path = store.latest().path(store.root, "feed")
    assert path.endswith("/feeds/demo_feed.json") and os.path.isfile(path)
    assert len(json.loads(open(path).read())) == len(ROWS)
    assert not [p for p in os.listdir(os.path.dirname(os.path.dirname(path))) if p.startswith("_writing")]
    publish_feed(frame(spark).limit(0), scratch, "demo_feed")
    assert open(store.latest().path(store.root, "feed")).read().strip() == "[]"


def test_commit_records_check_results(spark, scratch):
    from civicflow.sinks.publish import repeated_keys

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    checks = repeated_keys(df, "id")
    assert checks == {"repeated id values": 1}
    publish_dataset(df, scratch, "checked", primary_key="id", checks=checks)
    assert dataset_store(spark, scratch, "checked").latest().checks == checks
