"""Lenient integers and UTC conversion against Python's decimal and datetime on
generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import lenient_int, to_utc_naive

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_int(text):
    if text is None:
        return None
    inner = text.strip(" \t\n\r\f")
    if not DECIMAL.fullmatch(inner):
        return None
    try:
        value = Decimal(inner).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return int(value) if -(2 ** 31) <= value <= 2 ** 31 - 1 else None


COUNT_PIECES = ["0", "1", "2", "5", "9", "12", "2147483647", "2147483648", ".", ".5", "e", "E", "-", "+", " ",
                "\t", ",", "n/a", "TBD", "x"]


def spark_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, s {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(COUNT_PIECES), max_size=5).map("".join)),
                       min_size=1, max_size=40))
def test_lenient_int_matches_decimal_rounding(spark, values):
    assert spark_column(spark, values, lenient_int) == [python_int(v) for v in values]


STAMPS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31))
OFFSETS = st.sampled_from([None, "Z", "+00:00", "-07:00", "+05:30", "-0800", "+09", "-03"])


def render(stamp: dt.datetime, offset, sep: str, frac: bool) -> str:
    text = stamp.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if frac and stamp.microsecond:
        text += f".{stamp.microsecond:06d}"
    return text + (offset or "")


def python_utc(stamp: dt.datetime, offset, frac: bool) -> dt.datetime:
    base = stamp if frac else stamp.replace(microsecond=0)
    if offset in (None, "Z"):
        return base
    sign = -1 if offset[0] == "-" else 1
    digits = offset[1:].replace(":", "")
    minutes = int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0)
    return base - sign * dt.timedelta(minutes=minutes)


@SETTINGS
@given(cases=st.lists(st.tuples(STAMPS, OFFSETS, st.sampled_from(["T", " "]), st.booleans()),
                      min_size=1, max_size=40))
def test_to_utc_naive_matches_datetime(spark, cases):
    texts = [render(s, o, sep, frac) for s, o, sep, frac in cases]
    got = spark_column(spark, texts, lambda c: to_utc_naive(c, strict=False))
    assert got == [python_utc(s, o, frac) for s, o, sep, frac in cases]
