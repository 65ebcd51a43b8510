"""Nearest neighbours against a search through all pairs."""

import math
import random

import pytest

from civicflow.operators.nearest import nearest_lower

SCHEMA = "school string, grade string, current int, lat double, lng double"


def great_circle(a, b):
    (lat, lng), (lat2, lng2) = a, b
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half(lat, lat2) + math.cos(math.radians(lat)) * math.cos(math.radians(lat2)) * half(lng, lng2))))


def all_pairs(rows):
    found = {}
    for row in rows:
        near = [(round(great_circle(row[3:], other[3:]), 9), other[2], other[0]) for other in rows
                if other[1] == row[1] and other[0] != row[0] and other[2] < row[2]]
        if near:
            found[row] = min(near)
    return found


def spread(seed):
    """Made-up schools: a town, the rest of the world, and places that share coordinates."""
    draw = random.Random(seed)
    places = [(37.7 + draw.random() / 10, -122.4 + draw.random() / 10) for _ in range(40)]
    places += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(20)]
    return list({(f"s{draw.randrange(50)}", draw.choice("K1"), draw.randrange(30), *draw.choice(places)) for _ in range(200)})


@pytest.mark.parametrize("rows", [
    spread(1), spread(2),
    [("a", "K", 5, 0.0, 179.99), ("b", "K", 1, 0.0, -179.99), ("c", "K", 1, 0.0, 179.0)],  # across the date line
    [("a", "K", 5, 10.0, 20.0), ("b", "K", 3, 10.0, 20.1), ("c", "K", 2, 10.0, 19.9), ("d", "K", 2, 10.0, 20.1)],  # equal distances
    [("a", "K", 5, 90.0, 0.0), ("b", "K", 3, -90.0, 0.0), ("a", "K", 1, 90.0, 0.0)],  # pole to pole; a school is no neighbour of itself
    [("a", "K", 5, 1.0, 1.0), ("b", "1", 3, 1.0, 1.0), ("c", "K", 5, 1.0, 1.0)],  # none
])
def test_equals_a_search_through_all_pairs(spark, rows):
    got = nearest_lower(spark.createDataFrame(rows, SCHEMA), ["grade"], "school", "current")
    found = {(r.school, r.grade, r.current, r.lat, r.lng): (r.distance_km, r.nearest_value, r.nearest_name) for r in got.collect()}
    expected = all_pairs(rows)
    assert found.keys() == expected.keys()
    for row, (km, value, name) in expected.items():
        assert found[row][1:] == (value, name)
        assert found[row][0] == pytest.approx(km, abs=1e-6)
