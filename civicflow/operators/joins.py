"""The equi-joins of the jobs. NULL keys never match; skew is left to AQE's skew-join
split and to map-side pre-aggregation of the right sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.stamps import change_since


def apply_aliases(df: DataFrame, col: str, aliases: DataFrame, out: str,
                  alias_col: str = "alias", canonical_col: str = "canonical") -> DataFrame:
    """Add ``out`` = the canonical spelling of ``col`` from an alias table, else ``col``.

    Matching is exact (no trimming, case-sensitive). The alias table is made unique on
    its alias first, so a sheet row can never multiply. The join strategy is left to
    the planner: AQE broadcasts the alias table when its measured size is small.
    """
    crosswalk = (aliases.select(F.col(alias_col).alias("__alias"), F.col(canonical_col).alias("__canonical"))
                 .filter(F.col("__alias").isNotNull())
                 .groupBy("__alias").agg(F.min("__canonical").alias("__canonical")))
    joined = df.join(crosswalk, df[col] == crosswalk["__alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__canonical"), F.col(col))).drop("__alias", "__canonical")


def link_records(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on already-normalised key columns present on both sides.

    The right side must be unique per key (it is an aggregate), so left rows never
    multiply; rows with a NULL key part never match.
    """
    return left.join(right, list(keys), "inner")


def enrich_by_name(facts: DataFrame, directory: DataFrame, key: str = "name_key") -> DataFrame:
    """Inner join facts to a directory on one key. Misses vanish; a key held by k
    directory rows yields k rows."""
    return facts.join(directory, key, "inner")


def unique_prior(prior: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per prior key, failing the job if a key carries conflicting rows.

    Exact repeats collapse, so a re-published snapshot never compounds fan-out from
    run to run. Keys with a NULL part can never match an equality join and are left
    out. One aggregation does both the de-duplication and the conflict test: the
    smallest and largest row of a key must be equal. It pre-aggregates map-side, so a
    hot key costs no more than any other.
    """
    rest = [c for c in prior.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    present = prior
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    agg = present.groupBy(*keys).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    checked = agg.withColumn(
        "__lo", F.when(F.col("__lo").eqNullSafe(F.col("__hi")), F.col("__lo")).otherwise(
            F.raise_error(F.lit("prior snapshot has conflicting rows for one key")).cast(agg.schema["__lo"].dataType)))
    return checked.select(*keys, *[F.col("__lo")[c].alias(c) for c in rest])


def conflicting_keys(prior: DataFrame, keys: Sequence[str]) -> int:
    """Number of prior keys (no NULL part) whose rows disagree; 0 means the prior is usable."""
    rest = [c for c in prior.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    present = prior
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    spread = present.groupBy(*keys).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return int(spread.agg(F.count_if(~F.col("lo").eqNullSafe(F.col("hi")))).first()[0] or 0)


def snapshot_delta(current: DataFrame, prior: DataFrame, current_keys: Sequence[str],
                   prior_keys: Sequence[str], measures: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Left join current rows to the prior snapshot with plain equality and add changes.

    ``measures`` holds ``(current_col, prior_col, change_col)``. A new key or a NULL
    prior gives a change of 0; a NULL current value gives NULL. Prior-only keys vanish.
    """
    cond = None
    for ck, pk in zip(current_keys, prior_keys):
        term = current[ck] == prior[pk]
        cond = term if cond is None else cond & term
    joined = current.join(prior, cond, "left")
    for cur, pri, out in measures:
        joined = joined.withColumn(out, change_since(F.col(cur), F.col(pri)))
    return joined
