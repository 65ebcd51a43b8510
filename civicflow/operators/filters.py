"""Row filters and predicate builders. Each keeps whole rows and never reorders them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.text import is_blank


def conform(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project and rename: keep only the mapped source columns, under their new names.

    ``mapping`` is ``{source: target}`` in output order; anything not listed (such as
    a wide raw column) is dropped before it is ever read.
    """
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is NULL, empty, or only spaces (incl. no-break spaces)."""
    return df.filter(~is_blank(F.col(col)))


def filter_allowed(df: DataFrame, checks: Sequence[tuple[str, Sequence[str], bool]]) -> DataFrame:
    """Exact, case-sensitive allow-list filters.

    ``checks`` holds ``(column, values, optional)``. An empty optional list switches that
    filter off; an empty required list keeps only rows whose value is ``''``.
    Values are passed as literals, never pasted into SQL text.
    """
    for col, values, optional in checks:
        values = list(values)
        if not values:
            if optional:
                continue
            values = [""]
        df = df.filter(F.col(col).isin(values))
    return df


def within_lookback(col: Column, run_date: date, months: int = 12) -> Column:
    """Dates from ``31 * months`` days before the run date to the run date, inclusive.

    NULL dates and future-dated junk fall outside.
    """
    end = F.lit(run_date)
    return col.between(F.date_sub(end, 31 * months), end)


def text_date_window(text: Column, start: date, end: date) -> Column:
    """A filter on raw date text that Parquet statistics can use.

    Any text that starts with a ``YYYY-MM-DD`` date inside ``[start, end]`` sorts
    between ``start`` and the day after ``end``, so this comparison is implied by the
    exact date test and safe to add in front of it; unlike a parsed date it is pushed
    down to the scan, where row groups outside the window are skipped unread.
    """
    from datetime import timedelta

    return (text >= F.lit(start.isoformat())) & (text < F.lit((end + timedelta(days=1)).isoformat()))


def lookback_start(run_date: date, months: int) -> date:
    from datetime import timedelta

    return run_date - timedelta(days=31 * months)


def within_last_days(col: Column, run_date: date, days: int = 30) -> Column:
    """Dates on or after ``days`` days before the run date."""
    return col >= F.date_sub(F.lit(run_date), days)


def active_in_category(end: Column, text: Column, keyword: str, code: Column, prefix: str) -> Column:
    """No end date, and :func:`in_category`."""
    return end.isNull() & in_category(text, keyword, code, prefix)


def in_category(text: Column, keyword: str, code: Column, prefix: str) -> Column:
    """The licence text contains ``keyword`` (case-sensitive) or the industry code starts
    with ``prefix``. A NULL in either test counts as false."""
    return F.coalesce(text.contains(keyword), F.lit(False)) | F.coalesce(code.startswith(prefix), F.lit(False))


def flag_and_status(flag: Column, status: Column, allowed: Sequence[str]) -> Column:
    """Flag is true and status is one of ``allowed`` (exact); NULL in either drops the row."""
    return F.coalesce(flag & status.isin(list(allowed)), F.lit(False))


def decode(col: Column, labels: Mapping[str, str]) -> Column:
    """Replace known codes by their labels; any other code passes through unchanged."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)
