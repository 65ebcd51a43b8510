"""Boilerplate lines: those found on many distinct sites, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import stored
from civicflow.session import read_table

#: A line on so many distinct sites is boilerplate.
SITES = 10
#: Registers of a sketch, as a power of two, and three times its relative error.
SKETCH_BITS, MARGIN = 10, 0.1
#: The column that counts the lines removed.
REMOVED = "removed_lines"


def boilerplate_lines(docs: DataFrame, sites: int = SITES, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source") -> DataFrame:
    """The occurrences of boilerplate lines that should go, as lists of line numbers by
    document (``doc_id`` and ``digest`` of its text).

    A sketch of its sites is kept for each line, and merged where tasks meet. Where the
    estimate lies near the threshold the distinct sites are counted exactly. The document
    with the lowest id keeps the line, so nothing disappears from the corpus, even where
    copies of a whole document lie on many sites. Surrounding white space doesn't count.
    """
    line = F.trim(F.regexp_replace("line", r"^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+$", ""))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.xxhash64(site_col).alias("site"),
                     F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
             .withColumn("line", line).where("line <> ''").withColumn("line", F.xxhash64("line")))
    lines = stored(lines, "lines")
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("doc_id").alias("first"))
              .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= sites * (1 - MARGIN)))
    spread = stored(spread, "spread-lines")
    near = spread.where(F.col("sites") <= sites * (1 + MARGIN)).select("line", "first")
    exact = (lines.join(near, "line").groupBy("line", "first", "site").count()
             .groupBy("line", "first").count().where(F.col("count") >= sites).select("line", "first"))
    common = spread.where(F.col("sites") > sites * (1 + MARGIN)).select("line", "first").union(exact)
    return lines.join(common, "line").where("doc_id > first").groupBy("doc_id", "digest").agg(F.collect_set("at").alias("gone"))


def remove_boilerplate(docs: DataFrame, sites: int = SITES, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut out of the text, and ``removed_lines``, their number.

    Every row stays, with all its columns; one named ``removed_lines`` is replaced. NULL texts stay NULL; rows without an id are
    left as they are and not counted; rows without a site count as one site.
    """
    gone = boilerplate_lines(docs, sites, id_col, text_col, site_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text")).join(gone, ["doc_id", "digest"], "left")
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return rows.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != REMOVED),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(REMOVED))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "removed_lines")
