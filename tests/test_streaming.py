"""Streaming jobs: results equal the batch jobs whatever the arrival order, and a
restart or a replayed micro-batch never counts a row twice. Rows are made up."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from civicflow.sinks.publish import read_table_version, table_store
from civicflow.streaming.common import batch_merger, run_available, table_stream
from civicflow.streaming.disclosures import start_disclosure_dedupe
from civicflow.streaming.inspections import KEYS, merge_first
from civicflow.streaming.jobs import upsert_by_id
from civicflow.sources.files import DISCLOSURE_ITEM_SCHEMA

INSPECTION_SCHEMA = "inspection_id string, dba string, street_address_clean string, inspection_date string, " \
                    "inspection_type string"

WAVES = [
    [("a1", "Cafe Uno", "10 Oak St", "2026-08-10T00:00:00.000", "Routine"),
     ("b1", "Tea Hut", "5 Elm Str", "2026-07-20T00:00:00.000", "Routine")],
    [("a2", "CAFE UNO ", "10 OAK ST.", "2026-08-01T00:00:00.000", "Routine"),
     ("a1", "Cafe Uno", "10 Oak St", "2026-08-10T00:00:00.000", "Routine"),
     ("c1", None, "1 Nowhere", "2026-08-01T00:00:00.000", "Routine")],
    [("a3", "Cafe Uno", "10 Oak St", "2025-09-01T00:00:00.000", "Late old row"),
     ("b2", "tea hut", "5 elm street", "2027-01-01T00:00:00.000", "Future junk"),
     ("b3", "Tea Hut", "5 Elm St", "bad date", "Junk")],
]


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    merge = batch_merger(scratch, "first", KEYS, merge_first)
    rows = spark.createDataFrame([("cafe", "1 a st", dt.date(2026, 8, 1)), ("cafe", "1 a st", dt.date(2026, 8, 3))],
                                 "name_key string, addr_key string, inspection_date date")
    merge(rows, 0)
    merge(rows, 0)
    merge(rows.limit(0), 1)
    got = read_table_version(spark, scratch, "first").collect()
    assert [(r["first_inspected"], r["inspections"]) for r in got] == [(dt.date(2026, 8, 1), 2)]


def test_upsert_replaces_changed_rows(spark):
    old = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, v string")
    new = spark.createDataFrame([("1", "new"), ("1", "new"), ("3", "add")], "id string, v string")
    assert sorted(tuple(r) for r in upsert_by_id(old, new).collect()) == [("1", "new"), ("2", "keep"), ("3", "add")]


def test_disclosure_stream_emits_each_distinct_row_once(spark, scratch):
    src = f"{scratch}/rows.parquet"
    item = ("x1", "f1", "Doe, Jane", "Dept", "Pos", "ScheduleD", 2025, "2025-03-01T00:00:00Z",
            "2025-01-01T00:00:00-07:00", "2025-12-31T00:00:00", False, None, '{"NameOfSource":"Club"}')
    other = item[:-1] + ('{"NameOfSource":"Other"}',)
    spark.createDataFrame([item, item], DISCLOSURE_ITEM_SCHEMA).write.mode("append").parquet(src)
    run_available(start_disclosure_dedupe(table_stream(spark, scratch, "rows"), f"{scratch}/work"))
    spark.createDataFrame([item, other], DISCLOSURE_ITEM_SCHEMA).write.mode("append").parquet(src)
    run_available(start_disclosure_dedupe(table_stream(spark, scratch, "rows"), f"{scratch}/work"))
    got = spark.read.parquet(f"{scratch}/work/disclosures")
    assert got.count() == 2
    assert got.filter(F.col("period_start") == F.lit("2025-01-01 07:00:00").cast("timestamp_ntz")).count() == 2


def test_follow_up_step_catches_up_after_a_stop_between_commits(spark, scratch):
    from civicflow.streaming.common import versioned_step

    rows = spark.createDataFrame([("cafe", "1 a st", dt.date(2026, 8, 1))],
                                 "name_key string, addr_key string, inspection_date date")
    calls = []

    def failing(version, table):
        calls.append(version)
        raise RuntimeError("stopped before the follow-up commit")

    try:
        batch_merger(scratch, "first", KEYS, merge_first, failing)(rows, 0)
    except RuntimeError:
        pass
    step = versioned_step(scratch, "doubled", lambda t: t.withColumn("inspections", F.col("inspections") * 2))
    replay = batch_merger(scratch, "first", KEYS, merge_first, step)
    replay(rows, 0)
    replay(rows, 0)
    assert calls == [1]
    assert [r["inspections"] for r in read_table_version(spark, scratch, "first").collect()] == [1]
    assert [r["inspections"] for r in read_table_version(spark, scratch, "doubled").collect()] == [2]


def test_stream_reads_only_its_own_table(spark, scratch):
    rows = spark.createDataFrame([("1", "a")], "id string, v string").coalesce(1)
    for name in ("rows.parquet", "rows_old.parquet"):  # folders of part files
        rows.write.parquet(f"{scratch}/{name}")
    single = f"{scratch}/single"
    part = spark.read.format("binaryFile").load(f"{scratch}/rows.parquet/*.parquet").first()["path"]
    os.makedirs(single)
    for name in ("rows.parquet", "rows_old.parquet"):  # the same tables as single files
        shutil.copy(part.removeprefix("file:"), f"{single}/{name}")
    for folder in (scratch, single):
        query = (table_stream(spark, folder, "rows").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/log").start(f"{folder}/out"))
        run_available(query)
        assert spark.read.parquet(f"{folder}/out").count() == 1


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    merge = batch_merger(scratch, "first", KEYS, merge_first)
    rows = spark.createDataFrame([(f"cafe {i}", f"{i} oak st", dt.date(2026, 8, 1)) for i in range(300)], "name_key string, addr_key string, inspection_date date")
    merge(rows, 0)
    store = table_store(spark, scratch, "first")
    before = store.latest().files["buckets"]
    for batch in (1, 2):
        merge(rows.limit(2).withColumn("inspection_date", F.lit(dt.date(2026, 7, batch))), batch)
    after = store.latest().files["buckets"]
    assert len(before) > 40 and 1 <= sum(before[k] != after[k] for k in before) <= 2
    changed = [k for k in before if before[k] != after[k]]
    assert not os.path.exists(f"{store.root}/{before[changed[0]]['path']}")  # two versions back
    assert all(os.path.exists(f"{store.root}/{own['path']}") for own in after.values())
    table = read_table_version(spark, scratch, "first")
    assert table.count() == 300 == store.latest().rows
    assert {(r.first_inspected, r.inspections) for r in table.where("inspections > 1").collect()} == {(dt.date(2026, 7, 1), 3)}
