"""Lenient and strict casts for text that arrives from loosely typed sources.

Bad input becomes NULL and the row stays, except where a cast is declared strict.
Every function here is a native expression; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def is_decimal_text(col: Column) -> Column:
    """True when the whole text is a decimal number."""
    return col.rlike(rf"^{DECIMAL_TEXT}\z")


def decimal_to_int(text: Column) -> Column:
    """Integer value of decimal-number text, rounded half away from zero.

    NULL when the text is not a decimal number or the value leaves the 32-bit range.
    Going through an exact decimal avoids the rounding errors of a double. Exponents
    too large for that decimal are decided directly: a zero mantissa is 0 whatever the
    exponent, and a negative exponent longer than the integer digits rounds to 0.
    """
    int_digits = F.regexp_extract(text, r"^[+-]?([0-9]+)", 1)
    exp_text = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    exponent = exp_text.try_cast("long")
    zero = F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1).rlike(r"^[0.]+\z")
    vanishing = exp_text.startswith("-") & (exponent.isNull() | (exponent < -(F.length(int_digits) + 1)))
    cut = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1")  # else the cast rounds a first time
    rounded = F.round(cut.try_cast("decimal(38,18)"), 0).try_cast("int")
    return F.when(is_decimal_text(text), F.when(zero | vanishing, F.lit(0)).otherwise(rounded))


def lenient_int(col: Column, pad: str = r"[ \t\n\r\f]*") -> Column:
    """Integer from count-like text: outer whitespace allowed, decimals rounded.

    ``'3.0'`` gives 3, ``'2.5'`` gives 3, ``' 7 '`` gives 7; ``'1,204'``, ``'n/a'``,
    ``'-'``, ``''`` and out-of-range values give NULL.
    """
    inner = F.regexp_extract(col, rf"^{pad}({DECIMAL_TEXT}){pad}\z", 1)
    return F.when(col.isNotNull() & (inner != ""), decimal_to_int(inner))


def lenient_double(col: Column) -> Column:
    """Double from numeric text (outer whitespace allowed); anything else is NULL."""
    inner = F.regexp_extract(col, rf"^[ \t\n\r\f]*({DECIMAL_TEXT})[ \t\n\r\f]*\z", 1)
    return F.when(col.isNotNull() & (inner != ""), inner.try_cast("double"))


def json_double(col: Column) -> Column:
    """Double from a JSON scalar's text: a number, or a string holding a decimal number."""
    return F.when(is_decimal_text(col), col.try_cast("double"))


def date_prefix(col: Column) -> Column:
    """Calendar date of text that starts with a valid ``YYYY-MM-DD``.

    An optional time part may follow after ``T`` or a space; anything else gives NULL.
    """
    head = F.substring(col, 1, 10)
    shaped = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z")
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


# An explicit UTC offset at the end of a date-time text: Z, +hh, +hh:mm or +hhmm.
_ZONED_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r" ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
_PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def to_utc_naive(col: Column, strict: bool = True) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of ISO-8601 text.

    An offset (``Z``, ``+hh``, ``+hh:mm``, ``+hhmm``) is applied; text without one is
    taken as UTC, if it is nothing but a date and a time; ``T`` or a space separates
    them. Invalid text is NULL when
    lenient and an error when strict. The session time zone plays no part: zoned
    text goes through its absolute instant (epoch microseconds), unzoned text is read
    as a wall-clock time directly. Each parse runs once per value.
    """
    zoned = col.rlike(_ZONED_TIME)
    instant = F.unix_micros(col.try_cast("timestamp"))
    from_instant = F.timestamp_add("MICROSECOND", instant, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    utc = F.when(zoned, from_instant).otherwise(F.when(col.rlike(_PLAIN_TIME), col.try_cast("timestamp_ntz")))
    if not strict:
        return utc
    failure = F.raise_error(F.concat(F.lit("not a valid time: "), col)).cast("timestamp_ntz")
    return F.coalesce(utc, F.when(col.isNotNull(), failure))


def naive_timestamp(col: Column) -> Column:
    """Time without zone read from text, dropping (not applying) any offset; NULL if invalid."""
    return col.try_cast("timestamp_ntz")


def lenient_cast(col: Column, dtype: str) -> Column:
    """Cast text leniently: bad input becomes NULL and the row stays.

    ``int`` rounds decimal text half away from zero, ``double`` accepts decimal text
    only, ``date`` takes the calendar date of a leading ``YYYY-MM-DD``, and
    ``timestamp`` reads a time without zone (any offset dropped).
    """
    casts = {"int": lenient_int, "double": lenient_double, "date": date_prefix, "timestamp": naive_timestamp}
    if dtype not in casts:
        raise ValueError(f"no lenient cast to {dtype}")
    return casts[dtype](col)
