"""Aggregations: first event per entity, exact de-duplication, observed row counts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def first_event(df: DataFrame, keys: Sequence[str], ts: str, out: str) -> DataFrame:
    """Earliest ``ts`` per key (NULL keys group together; NULL times are ignored).

    ``min`` is combinable, so Spark pre-aggregates on the map side and a hot key
    (a chain holding a tenth of all rows) shuffles one partial row per task.
    """
    return df.groupBy(*keys).agg(F.min(ts).alias(out))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; NULLs compare equal.

    Idempotent and independent of row order and partitioning. Map and variant columns
    cannot be compared, so de-duplicate JSON while it is still text.
    """
    return df.distinct()


def with_row_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows while the DataFrame is being written.

    Read ``observation.get[name]`` after the action; no second pass over the data.
    """
    obs = Observation(f"count-{name}-{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs
