"""Recorded answers of paged services: the right answer for each page, and gaps. All answers are made up."""

import json

from pyspark.sql import types as T

from civicflow.plans.fetched import yearly_changes
from civicflow.sources.recorded import land_pages, land_slices, page_gaps, page_items, slice_coverage, slice_rows

ITEM = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def page(ids, more):
    return json.dumps({"items": [{"id": i, "n": 1} for i in ids], "hasNextPage": more})


def test_pages_with_retries_repeats_and_gaps(spark, scratch):
    answers = [
        ("A", 1, 5, 200, page(["a", "b"], True)), ("A", 1, 1, 200, page(["old"], True)), ("A", 1, 9, 500, None),
        ("A", 2, 2, 200, page(["b", "c"], True)[:-5]), ("A", 2, 3, 200, page(["b", "c"], False)), ("A", 3, 4, 200, page([], False)), ("A", 4, 6, 404, ""),
        ("B", 1, 7, 200, page([], False)),  # a search without results
        ("C", 1, 10, 200, page(["x"], True)), ("C", 2, 11, 503, "busy"), ("C", 3, 12, 200, page(["y"], False)),
        ("D", 1, 13, 200, '{"items": [{"id": "z"'), ("E", 2, 14, 200, page(["q"], True)),
    ]
    rows = spark.createDataFrame(answers, "agency string, page long, response_id long, status long, body string")
    pages = land_pages(rows, ITEM, scratch, "agency")
    assert sorted((r.source, r.id) for r in page_items(pages).collect()) == [
        ("A", "a"), ("A", "b"), ("A", "b"), ("A", "c"), ("C", "x"), ("C", "y"), ("E", "q")]
    assert sorted(map(tuple, page_gaps(rows, pages, "agency").collect())) == [("C", 3, 1, 2), ("D", None, 1, 1), ("E", None, 1, 1)]


def test_slices_that_overlap_repeat_or_leave_a_gap(spark, scratch):
    body = lambda start, end: json.dumps([{"id": f"r{i}", "n": i} for i in range(start, end)])
    count = lambda n: json.dumps([{"count": str(n)}])
    answers = [
        ("P", "count", 0, 1, 200, count(10)), ("P", "rows", 0, 2, 200, body(0, 4)), ("P", "rows", 0, 3, 200, body(0, 4)),
        ("P", "rows", 2, 4, 200, body(2, 6)), ("P", "rows", 6, 5, 200, body(6, 10)), ("P", "rows", 6, 6, 200, body(6, 10)[:-9]), ("P", "rows", 10, 7, 200, "[]"),
        ("Q", "count", 0, 8, 200, count(6)), ("Q", "rows", 0, 9, 200, body(0, 2)), ("Q", "rows", 3, 10, 200, body(3, 6)),  # row 2 is missing
        ("R", "count", 0, 11, 200, count(5)), ("R", "rows", 0, 12, 200, body(0, 4)),  # the last row is missing
        ("S", "count", 0, 13, 200, count(0)), ("T", "rows", 0, 14, 200, body(0, 1)), ("U", "count", 0, 15, 200, count(1)), ("U", "rows", 0, 16, 500, None),
    ]
    rows = spark.createDataFrame(answers, "portal string, request string, row_offset long, response_id long, status long, body string")
    slices = land_slices(rows, ITEM, scratch, "portal")
    used, coverage = slice_coverage(rows, slices, "portal")
    assert sorted(map(tuple, coverage.collect())) == [("P", 10, None), ("Q", 6, 2), ("R", 5, 4), ("S", 0, None), ("T", None, 0), ("U", 1, 0)]
    assert sorted((r.source, r.n) for r in slice_rows(slices, used, coverage).collect()) == [("P", i) for i in range(10)]


def test_yearly_changes(spark):
    item = lambda filer, year, entity, archived=None, agency="A": (agency, filer, year, archived, None, json.dumps({"EntityName": entity}))
    items = spark.createDataFrame([
        item("Ann", 2023, "Acme"), item("Ann", 2023, " Bolt "), item("Ann", 2024, "ACME"), item("Ann", 2024, "Cobalt"), item("Ann", 2024, "cobalt "),
        item("Ann", 2024, "Hidden", True), item("Ann", 2026, "Acme"),  # nothing reported for 2025
        item("Bo", 2023, "Acme"), item("Bo", 2024, ""),  # reported, but no entity
        item("Bo", 2024, "Acme", agency="B"), item(None, 2024, "Acme"), item("Cy", None, "Acme")],
        "agency string, filerName string, year long, isArchived boolean, isSuperceded boolean, content string")
    assert sorted(map(tuple, yearly_changes(items).collect())) == [
        ("A", "Ann", 2024, "acme", "kept"), ("A", "Ann", 2024, "bolt", "dropped"), ("A", "Ann", 2024, "cobalt", "new"), ("A", "Bo", 2024, "acme", "dropped")]
