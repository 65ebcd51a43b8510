"""Data-quality checks. Each returns a DataFrame of violations; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_nulls(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Rows of ``df`` that break each check, all counted in one pass.

    ``checks`` holds ``(relation, column, broken)``, so relations staged from one source
    can share its scan. Checks that no row breaks give no row. Columns: relation, column,
    null_rows.
    """
    counts = df.agg(*[F.count_if(broken).alias(f"n{i}") for i, (_, _, broken) in enumerate(checks)])
    found = F.array(*[F.struct(F.lit(relation).alias("relation"), F.lit(column).alias("column"), F.col(f"n{i}").alias("null_rows"))
                      for i, (relation, column, _) in enumerate(checks)])
    return counts.select(F.inline(found)).filter(F.col("null_rows") > 0)


def check_not_null(df: DataFrame, cols: Sequence[str], relation: str) -> DataFrame:
    """NULL counts per column, one aggregation pass; columns without NULLs give no row.

    NaN is a value, not NULL. Columns: relation, column, null_rows.
    """
    return count_nulls(df, [(relation, c, F.col(c).isNull()) for c in cols])


def check_unique(df: DataFrame, key: str, relation: str) -> DataFrame:
    """Key values that occur in more than one row (NULL keys are never reported).

    Counting pre-aggregates map-side, so a hot key does not overload one task.
    Columns: relation, key_value, rows.
    """
    return (df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(relation).alias("relation"), "key_value", "rows"))


def _nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType, T.MapType))


def feed_rules(df: DataFrame) -> tuple[list[str], list[str]]:
    """Split the feed-contract rules into those decided by the schema alone and
    those that need the rows. Returns (violated schema rules, row rules to run)."""
    cols = set(df.columns)
    violated = []
    if any(_nested(f.dataType) for f in df.schema.fields):
        violated.append("flat")
    if "id" not in cols:
        violated.append("id_present")
    if "name" not in cols:
        violated.append("name_present")
    if not ({"lat", "lng"} <= cols or "address" in cols):
        violated.append("location_present")
    row_rules = ["id_not_null", "id_unique"] if "id" in cols else []
    return violated, row_rules


def check_feed(df: DataFrame, feed: str) -> DataFrame:
    """Feed-contract violations of one feed: one row per (feed, rule) violated.

    Rules: flat (no struct, array or map column), id_present, id_not_null and
    id_unique (only when id exists), name_present, and location_present (lat and lng,
    or an address). Extra columns are allowed. Columns: feed, rule.
    """
    spark = df.sparkSession
    violated, row_rules = feed_rules(df)
    static = spark.createDataFrame([(feed, r) for r in violated], "feed string, rule string")
    if not row_rules:
        return static
    per_id = (df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                   F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("dups")))
    dynamic = per_id.selectExpr(
        "stack(2, 'id_not_null', coalesce(nulls, 0) > 0, 'id_unique', coalesce(dups, 0) > 0) as (rule, bad)"
    ).filter("bad").select(F.lit(feed).alias("feed"), "rule")
    return static.unionByName(dynamic)


def type_changes(published: T.StructType, new: T.StructType, dataset: str) -> list[tuple[str, str, str, str]]:
    """Columns present in both schemas whose types differ: (dataset, column, old, new)."""
    new_types = {f.name: f.dataType for f in new.fields}
    out = []
    for f in published.fields:
        if f.name in new_types and new_types[f.name] != f.dataType:
            out.append((dataset, f.name, f.dataType.simpleString(), new_types[f.name].simpleString()))
    return out


def check_schema(spark, published: T.StructType, new: T.StructType, dataset: str) -> DataFrame:
    """Schema-stability violations: published columns whose type would change.

    Added or removed columns are not reported. Columns: dataset, column,
    published_type, new_type.
    """
    return spark.createDataFrame(type_changes(published, new, dataset),
                                 "dataset string, column string, published_type string, new_type string")


def feed_gate(df: DataFrame, feed: str, required: Sequence[str]) -> list[str]:
    """Every enforced feed check in one pass over the data.

    Returns the names of the failed checks: ``not_null:<col>`` for each required
    column holding a NULL, ``id_unique`` for repeated ids, and the feed-contract rules
    (schema rules are decided without reading any row). The per-id counts are
    pre-aggregated map-side, then folded into one row.
    """
    violated, row_rules = feed_rules(df)
    failed = list(violated)
    per_id = df.groupBy("id" if "id" in df.columns else F.lit(None).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required])
    summary = per_id.agg(
        F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("dups"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in required]).first()
    for c in required:
        if (summary[f"null_{c}"] or 0) > 0:
            failed.append(f"not_null:{c}")
    if "id_unique" in row_rules and (summary["dups"] or 0) > 0:
        failed.append("id_unique")
    if "id_not_null" in row_rules and (summary["null_ids"] or 0) > 0:
        failed.append("id_not_null")
    return failed
