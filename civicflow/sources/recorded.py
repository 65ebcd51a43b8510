"""Reading recorded answers of paginated services.

A fetcher that retries leaves several answers for one page: failed ones, bodies that were
cut off, repeats, and requests beyond the end. These functions parse the complete answers
once into a landed table, choose one answer for each page or slice from its small columns,
and say where the result has gaps. The rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicflow.functions.json import complete_json
from civicflow.sinks.publish import read_table_version, replace_table

SUCCESS = 200


def _landed(rows: DataFrame, landing_root: str, name: str) -> DataFrame:
    replace_table(rows, landing_root, name)
    return read_table_version(rows.sparkSession, landing_root, name)


def land_pages(answers: DataFrame, item_schema: T.StructType, landing_root: str, source_col: str, name: str = "pages") -> DataFrame:
    """The complete, successful answers of page-numbered searches (``{items, hasNextPage}``)
    as ``source``, ``page``, ``response_id``, ``more`` and ``items``, landed once."""
    body = T.StructType([T.StructField("items", T.ArrayType(item_schema)), T.StructField("hasNextPage", T.BooleanType())])
    parsed = answers.where(F.col("status") == SUCCESS).select(
        F.col(source_col).alias("source"), "page", "response_id", complete_json(F.col("body"), body).alias("body"))
    return _landed(parsed.select("source", "page", "response_id", F.col("body.hasNextPage").alias("more"), F.col("body.items").alias("items"))
                   .where("more is not null and items is not null"), landing_root, name)


def chosen_pages(pages: DataFrame) -> DataFrame:
    """One answer for each page, the latest, up to the first page of a source without a
    successor: ``source``, ``page``, ``response_id`` and ``last_page`` (NULL if never seen)."""
    latest = pages.groupBy("source", "page").agg(F.max(F.struct("response_id", "more")).alias("answer"))
    last = latest.where(~F.col("answer.more")).groupBy("source").agg(F.min("page").alias("last_page"))
    return latest.join(last, "source", "left").where("last_page is null or page <= last_page").select(
        "source", "page", "answer.response_id", "last_page")


def page_items(pages: DataFrame) -> DataFrame:
    """The items of the chosen answers, with their ``source``. Items that shifted from one
    page to the next while pages were read occur twice."""
    chosen = chosen_pages(pages).select("response_id")
    return pages.join(chosen, "response_id", "left_semi").select("source", F.inline("items"))


def page_gaps(answers: DataFrame, pages: DataFrame, source_col: str) -> DataFrame:
    """Sources whose pages are not all there: the last page, as far as known, how many
    pages before it have no usable answer, and the first of these."""
    asked = answers.groupBy(F.col(source_col).alias("source")).agg(F.max("page").alias("asked"))
    chosen = chosen_pages(pages)
    ends = asked.join(chosen.groupBy("source").agg(F.max("last_page").alias("last_page"), F.count("*").alias("usable")), "source", "left").select(
        "source", "last_page", F.coalesce("last_page", "asked").alias("end"), F.coalesce("usable", F.lit(0)).alias("usable"))
    # a page is missing first where the page before it is there and it is not
    there = chosen.select("source", F.explode(F.array(F.struct("page", F.lit(True).alias("there")), F.struct((F.col("page") + 1).alias("page"), F.lit(False).alias("there")))).alias("p"))
    start = ends.select("source", F.struct(F.lit(1).cast("long").alias("page"), F.lit(False).alias("there")).alias("p"))
    missing = there.union(start).select("source", "p.*").groupBy("source", "page").agg(F.max("there").alias("there")).where(~F.col("there"))
    first = missing.groupBy("source").agg(F.min("page").alias("first_missing"))
    return ends.where(F.col("usable") < F.col("end")).join(first, "source").select(
        "source", "last_page", (F.col("end") - F.col("usable")).alias("missing_pages"), "first_missing")


def land_slices(answers: DataFrame, row_schema: T.StructType, landing_root: str, source_col: str, name: str = "slices") -> DataFrame:
    """The complete, successful row answers of offset slices (JSON arrays) as ``source``,
    ``row_offset``, ``response_id`` and ``rows``, landed once."""
    parsed = answers.where((F.col("status") == SUCCESS) & (F.col("request") == "rows")).select(
        F.col(source_col).alias("source"), "row_offset", "response_id", complete_json(F.col("body"), T.ArrayType(row_schema)).alias("rows"))
    return _landed(parsed.where("rows is not null"), landing_root, name)


def slice_coverage(answers: DataFrame, slices: DataFrame, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Which rows each slice adds, and whether a source's slices cover its result.

    Slices are swept in order of their offset: each adds the rows past the highest end so
    far, so overlaps and repeats add nothing, and a slice that begins beyond it leaves a
    gap. Returns ``source``, ``response_id`` and ``skip`` (rows to leave out at the start) for
    the slices that add rows, and for each source ``total``, the counted rows, and
    ``first_missing``, the first position without a row (NULL if there is none). A source
    without a usable count has a NULL ``total`` and misses its first row.
    """
    counted = complete_json(F.col("body"), T.ArrayType(T.StructType([T.StructField("count", T.StringType())])))
    totals = (answers.where((F.col("status") == SUCCESS) & (F.col("request") == "count"))
              .select(F.col(source_col).alias("source"), "response_id", F.get(counted, F.lit(0))["count"].try_cast("long").alias("total"))
              .where("total is not null").groupBy("source").agg(F.max_by("total", "response_id").alias("total")))
    ends = slices.select("source", "response_id", "row_offset", (F.col("row_offset") + F.size("rows")).alias("end"))
    before = Window.partitionBy("source").orderBy("row_offset", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    swept = ends.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    reached = swept.groupBy("source").agg(F.min(F.when(F.col("row_offset") > F.col("covered"), F.col("covered"))).alias("gap"), F.max("end").alias("end"))
    sources = answers.select(F.col(source_col).alias("source")).distinct()
    end = F.coalesce("gap", "end", F.lit(0))
    coverage = sources.join(totals, "source", "left").join(reached, "source", "left").select(
        "source", "total", F.when(F.col("total").isNull(), 0).when(end < F.col("total"), end).alias("first_missing"))
    used = swept.where("end > covered").select("source", "response_id", F.greatest(F.col("covered") - F.col("row_offset"), F.lit(0)).cast("int").alias("skip"))
    return used, coverage


def slice_rows(slices: DataFrame, used: DataFrame, coverage: DataFrame) -> DataFrame:
    """Every row once, with its ``source``, of the sources that are covered."""
    whole = coverage.where("first_missing is null").select("source")
    chosen = used.join(whole, "source", "left_semi").select("response_id", "skip")
    rows = slices.join(chosen, "response_id").withColumn("rows", F.slice("rows", F.col("skip") + 1, F.greatest(F.size("rows"), F.lit(1))))
    return rows.select("source", F.inline("rows"))
