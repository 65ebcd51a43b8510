"""Text that looks usable and is not. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions import amount_or_sum, lenient_int, object_problem, parse_object, to_utc_naive

# Deliberately malformed content.
MALFORMED = ['{"City":"X","Amount":5} trailing', '{"City":"X"} {"City":"Y"}', "{'City':'X'}", '{"City":"X"', "5", '["X"]', '{"City":"X"},']


@pytest.mark.parametrize("text", MALFORMED)
def test_malformed_json_gives_null_and_is_reported(spark, text):
    row = spark.createDataFrame([(text,)], "c string").select(
        parse_object(F.col("c"), ["City"])["City"].alias("city"), object_problem(F.col("c")).alias("problem")).first()
    assert (row["city"], row["problem"]) == (None, "malformed")


def test_whole_objects_are_read(spark):
    rows = spark.createDataFrame([('{"City":"X","Amount":5}',), (' {"Gifts":[{"Amount":"2"},{"Amount":1.5}]} ',)], "c string")
    doc = parse_object(F.col("c"), ["City", "Amount", "Gifts"])
    got = rows.select(doc["City"], amount_or_sum(doc["Amount"], doc["Gifts"]), object_problem(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("X", 5.0, None), (None, 3.5, None)]


def test_times_with_an_unknown_offset_are_invalid(spark):
    texts = {"2026-08-01T10:00:00-07:00": dt.datetime(2026, 8, 1, 17), "2026-08-01T10:00:00": dt.datetime(2026, 8, 1, 10),
             "2026-08-01T10:00:00+5:30": None, "2026-08-01T10:00:00-7": None, "2026-08-01T10:00:00-07:00 ": None, "T12:30:00Z": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(to_utc_naive(F.col("t"), strict=False)).collect()] == list(texts.values())


def test_counts_are_rounded_once(spark):
    rows = spark.createDataFrame([("2.4999999999999999999",), ("2.5",)], "t string")
    assert [r[0] for r in rows.select(lenient_int(F.col("t"))).collect()] == [2, 3]
