"""Run stamps and change measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_text(as_of: datetime | str) -> str:
    """Canonical ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text of a run time (UTC, no zone)."""
    if isinstance(as_of, str):
        return as_of
    return as_of.isoformat(sep=" ")


def as_of_literal(as_of: datetime | str) -> Column:
    """The run time as one ``timestamp_ntz`` constant, fixed when the plan is built."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def stamp(df: DataFrame, as_of: datetime | str, name: str = "data_as_of") -> DataFrame:
    """Add one UTC publish time without zone, identical on every row of the run."""
    return df.withColumn(name, as_of_literal(as_of))


def change_since(current: Column, prior: Column) -> Column:
    """Change since the prior value: 0 without a prior, NULL without a current value."""
    return (current - F.coalesce(prior, current)).cast("bigint")
