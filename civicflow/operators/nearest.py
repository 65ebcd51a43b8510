"""Nearest neighbours on a sphere under a side condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import fresh_dir

EARTH_KM = 6371.0
#: Sides of the grid cells of each search, for a sphere of radius 1: from 400 m on Earth to all of it.
CELLS = [2.0 / 8**k for k in range(5, -1, -1)]


def distance_km(lat: Column, lng: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres between points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lng, lng2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(side: float) -> Column:
    """The cubic cell of a point on the sphere. Space has no date line and no poles."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    return F.array(*(F.floor(axis / side) for axis in axes))


def nearest_lower(points: DataFrame, within: list[str], name: str, value: str) -> DataFrame:
    """For each row, the nearest row with another ``name``, a lower ``value`` and equal
    ``within`` columns, as ``nearest_name``, ``nearest_value`` and ``distance_km``.

    ``points`` also has ``lat`` and ``lng`` in degrees; no column may be NULL and rows must
    differ. Equal distances go to the lower value, then to the first name. Rows without
    such a neighbour are left out.

    Rows look into the grid cells around their own. What they find there is final if it
    is no further than a cell's side, since no nearer one can lie outside; the others
    search again in cells eight times as wide. Rows that have no neighbour anywhere are
    dropped before the first search, so that the wide ones are left to few rows.
    """
    own = [*within, name, value, "lat", "lng"]
    # only the lowest value of each of the two first names at a place can be a neighbour there
    at_place = points.groupBy(*within, "lat", "lng", name).agg(F.min(value).alias(value))
    candidates = _lowest_two(at_place, [*within, "lat", "lng"], name, value).select(
        *within, F.col("found.name").alias("nearest_name"), F.col("found.value").alias("nearest_value"), "lat", "lng")
    lowest = _lowest_two(at_place.groupBy(*within, name).agg(F.min(value).alias(value)), within, name, value)
    reachable = lowest.groupBy(*within).agg(F.min("found").alias("first"), F.when(F.max("found") > F.min("found"), F.max("found")).alias("second"))
    below = F.when(F.col(name) == F.col("first.name"), F.col("second.value")).otherwise(F.col("first.value"))
    waiting = points.select(own).join(reachable, within).where(below < F.col(value)).select(own)

    found = None
    for side in CELLS:
        near = waiting.withColumn("_own", _cell(side))
        for axis in range(3):
            near = near.withColumn(f"_{axis}", F.explode(F.array(*(F.get("_own", F.lit(axis)) + step for step in (-1, 0, 1)))))
        near = near.withColumn("_cell", F.array("_0", "_1", "_2"))
        there = candidates.withColumn("_cell", _cell(side)).select(*within, "_cell", "nearest_name", "nearest_value", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
        pairs = near.join(there, [*within, "_cell"]).where((F.col(name) != F.col("nearest_name")) & (F.col("nearest_value") < F.col(value)))
        km = distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
        # rounded to a micrometre, so that distances that only differ by rounding errors are equal
        best = pairs.withColumn("distance_km", km).groupBy(own).agg(F.min(F.struct(
            F.round("distance_km", 9).alias("rounded"), "nearest_value", "nearest_name", "distance_km")).alias("best"))
        if side != CELLS[-1]:
            best = best.where(2 * F.sin(F.col("best.distance_km") / (2 * EARTH_KM)) <= side * (1 - 1e-9))
        step = _written(best.select(*own, "best.nearest_name", "best.nearest_value", "best.distance_km"), "nearest")
        found = step if found is None else found.union(step)
        waiting = _written(waiting.join(step.select(own), own, "left_anti"), "not-yet-found")
        if waiting.isEmpty():
            break
    return found


def _lowest_two(rows: DataFrame, by: list[str], name: str, value: str) -> DataFrame:
    """The two rows of each group with the lowest value, ties in the order of names, as ``found``."""
    entry = F.struct(F.col(value).alias("value"), F.col(name).alias("name"))
    first = rows.groupBy(by).agg(F.min(entry).alias("found"))
    rest = rows.join(first.withColumnRenamed("found", "_first"), by).where(entry > F.col("_first"))
    return first.union(rest.groupBy(by).agg(F.min(entry).alias("found")))


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
