"""The survival estimate against its definition, on made-up businesses."""

import random
from datetime import date, timedelta

import pytest

from civicflow.plans.survival import survival_by_neighborhood
from civicflow.sources.files import BUSINESS_LOCATION_SCHEMA

TODAY = date(2026, 8, 15)


def row(opened, ended, area, code="7225"):
    text = lambda day: day.isoformat() if isinstance(day, date) else day
    return "x", None, None, None, None, text(opened), text(ended), None, code, None, area


def test_equals_its_definition(spark):
    draw = random.Random(4)
    lives = []  # area, days, closed
    rows = [row("2026-13-01", None, "A"), row(None, None, "A"), row(TODAY + timedelta(1), None, "A"), row(date(2020, 1, 1), "soon", "A"),
            row(date(2020, 1, 1), date(2019, 1, 1), "A"), row(date(2010, 1, 1), None, "A", "5411"), row(date(2026, 1, 1), None, "young")]
    for _ in range(120):
        area, days = draw.choice(["A", "B", None]), draw.choice([365, 366, 730, draw.randrange(2000)])
        opened = TODAY - timedelta(days)
        ended = draw.choice([None, TODAY, TODAY + timedelta(9), opened + timedelta(min(days, draw.choice([0, 100, 365, 700])))])
        rows.append(row(opened, ended, area))
        closed = ended is not None and ended <= TODAY
        lives.append((area, (ended - opened).days if closed else days, closed))
    expected = {}
    for area in ("A", "B", None):
        own = [(days, closed) for where, days, closed in lives if where == area]
        for years in range(1, max(own)[0] // 365 + 1):
            share = 1.0
            for t in {days for days, closed in own if closed and days <= 365 * years}:
                share *= 1 - sum(life == (t, True) for life in own) / sum(days >= t for days, _ in own)
            expected[area, years] = (sum(days >= 365 * years for days, _ in own), sum(closed and days <= 365 * years for days, closed in own), pytest.approx(share))
    found = survival_by_neighborhood(spark.createDataFrame(rows, BUSINESS_LOCATION_SCHEMA))
    assert {(r.neighborhood, r.years): (r.observed, r.closed, r.survival) for r in found.collect()} == expected
