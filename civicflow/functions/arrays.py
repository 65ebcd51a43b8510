"""Lookups into arrays and nested lists of label/value pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_lng_lat(point: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a GeoJSON point struct (``coordinates = [lng, lat]``).

    Each is NULL when the point, its list, or that element is missing; extra elements
    are ignored. Positions are 1-based and never raise.
    """
    coords = point["coordinates"]
    lng = F.try_element_at(coords, F.lit(1)).try_cast("double")
    lat = F.try_element_at(coords, F.lit(2)).try_cast("double")
    return lng, lat


def attribute(fields: Column, label: str, label_key: str = "fieldLabel",
              value_key: str = "valueLabel") -> Column:
    """Value of the first entry, in list order, whose label equals ``label`` exactly.

    ``''`` when no entry has the label, when the list is NULL or empty, or when the
    first matching entry's value is NULL. Repeated labels are allowed (later ones are
    ignored), which is why this filters instead of building a map.
    """
    matches = F.filter(fields, lambda e: e[label_key] == F.lit(label))
    return F.coalesce(F.get(matches, 0)[value_key], F.lit(""))
