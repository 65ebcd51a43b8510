"""Properties that must hold for any input: partitioning does not change results,
exact de-duplication is idempotent, and record linkage never multiplies rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.operators.aggregates import dedupe_exact, first_event
from civicflow.operators.joins import link_records

# Made-up business names and addresses for the test.
NAMES = st.sampled_from(["Cafe Uno", "CAFE UNO", " Cafe Uno ", "Tea Hut", "", None])
ADDRS = st.sampled_from(["10 Oak St", "10 OAK ST.", "10 Oak Street Ste 4", "5 Elm", None])
DAYS = st.one_of(st.none(), st.dates().map(lambda d: d.isoformat()))
ROWS = st.lists(st.tuples(NAMES, ADDRS, DAYS), max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def keyed(spark, rows, parts):
    from civicflow.functions import address_key, name_key

    df = spark.createDataFrame(rows, "n string, a string, d string").repartition(parts)
    return df.select(name_key(F.col("n")).alias("name_key"), address_key(F.col("a")).alias("addr_key"),
                     F.col("d").cast("date").alias("d"))


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_first_event_ignores_partitioning(spark, rows, parts):
    one = sorted(map(tuple, first_event(keyed(spark, rows, 1), ["name_key", "addr_key"], "d", "f").collect()),
                 key=repr)
    many = sorted(map(tuple, first_event(keyed(spark, rows, parts), ["name_key", "addr_key"], "d", "f").collect()),
                  key=repr)
    assert one == many


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_dedupe_is_idempotent_and_order_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "n string, a string, d string")
    once = sorted(map(tuple, dedupe_exact(df.repartition(parts)).collect()), key=repr)
    twice = sorted(map(tuple, dedupe_exact(dedupe_exact(df)).collect()), key=repr)
    assert once == twice == sorted(set(rows), key=repr)


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_linkage_never_multiplies_left_rows(spark, left, right):
    biz = keyed(spark, left, 2).withColumn("row", F.monotonically_increasing_id())
    first = first_event(keyed(spark, right, 3), ["name_key", "addr_key"], "d", "first")
    linked = link_records(biz, first, ["name_key", "addr_key"])
    assert linked.count() == linked.select("row").distinct().count() <= len(left)
