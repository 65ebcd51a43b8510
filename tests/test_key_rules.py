"""The address and school-name keys against plain loop implementations of their rules,
on generated text built from the pieces the rules care about (made-up addresses and
school names)."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import address_key, school_name_key

WS = " \t\n\r\f"
WORD = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
MARKERS = ["ste", "suite", "unit", "fl", "floor", "rm", "room", "#"]
SUFFIXES = ["Elementary", "Middle", "High", "School for Equity", "School", "ES", "MS", "HS", "K-8", "K-5", "EES",
            "Children Center", "Children Centers", "SF Sch of the Arts A Public School"]
MODIFIERS = ["Alternative", "Academic", "Traditional", "FEC", "SOTA"]
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strip_spaces(s: str) -> str:
    a, b = 0, len(s)
    while a < b and unicodedata.category(s[a]) == "Zs":
        a += 1
    while b > a and unicodedata.category(s[b - 1]) == "Zs":
        b -= 1
    return s[a:b]


def skip(s: str, i: int, chars) -> int:
    while i < len(s) and s[i] in chars:
        i += 1
    return i


def unit_tail(t: str) -> bool:
    """Whitespace, a marker, optional whitespace, a word, optional whitespace, to the end."""
    j = skip(t, 0, WS)
    if j == 0:
        return False
    for m in MARKERS:
        if t.startswith(m, j):
            k = skip(t, j + len(m), WS)
            w = skip(t, k, WORD)
            if w > k and skip(t, w, WS) == len(t):
                return True
    return False


def loop_address_key(s):
    if s is None:
        return None
    s = s.lower().replace(".", "")
    out, i = [], 0
    while i < len(s):
        if s[i] in WORD:
            j = skip(s, i, WORD)
            run = s[i:j]
            out.append("st" if run in ("street", "str") else run)
            i = j
        else:
            out.append(s[i])
            i += 1
    s = "".join(out)
    for i in range(len(s)):
        if unit_tail(s[i:]):
            s = s[:i]
            break
    return strip_spaces(s)


def cut_trailing(s: str, words) -> str:
    folded = s.translate(ASCII_LOWER)
    for i in range(len(s) + 1):
        j = skip(s, i, WS)
        for w in words:
            wl = w.translate(ASCII_LOWER)
            if folded.startswith(wl, j) and skip(s, j + len(w), WS) == len(s):
                return s[:i]
    return s


def loop_school_key(s):
    if s is None:
        return None
    s = "".join(" " if c in "./," else c for c in s)
    s = cut_trailing(s, SUFFIXES)
    s = cut_trailing(s, MODIFIERS)
    out, i = [], 0
    while i < len(s):
        if s[i] in WS:
            i = skip(s, i, WS)
            out.append(" ")
        else:
            out.append(s[i])
            i += 1
    return strip_spaces("".join(out)).lower()


ADDRESS_PIECES = ["10", " ", "  ", "\t", " ", "Oak", "OAK", "St", "Street", "STR", "str.", ".", ",", "#",
                  "4", "4-B", "Ste", "Suite", "Unit", "Fl", "Floor", "rm", "Room", "2nd", "é", "Steiner",
                  "streetcar", "_x", "\n"]
SCHOOL_PIECES = ["Alamo", "Pine", " ", "  ", "\t", " ", ".", "/", ",", "(Jane)", "Elementary", "ES", "es",
                 "EES", "MS", "HS", "High", "School", "Middle", "K-8", "K-5", "Children", "Center", "Centers",
                 "Alternative", "Academic", "FEC", "SOTA", "for", "Equity", "Adams", "é", "-"]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def texts(pieces):
    one = st.lists(st.sampled_from(pieces), max_size=8).map("".join)
    return st.lists(st.one_of(st.none(), one), min_size=1, max_size=40)


def spark_keys(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


@SETTINGS
@given(values=texts(ADDRESS_PIECES))
def test_address_key_follows_its_rule(spark, values):
    assert spark_keys(spark, values, address_key) == [loop_address_key(v) for v in values]


@SETTINGS
@given(values=texts(SCHOOL_PIECES))
def test_school_name_key_follows_its_rule(spark, values):
    assert spark_keys(spark, values, school_name_key) == [loop_school_key(v) for v in values]


def test_loop_rules_on_worked_examples():
    assert loop_address_key("10 Oak St 2nd Floor") == "10 oak st 2nd"
    assert loop_address_key("100 Steiner") == "100"
    assert loop_address_key("10 Oak St Unit 4-B") == "10 oak st unit 4-b"
    assert loop_school_key("Mission High School") == "mission high"
    assert loop_school_key("Adams") == "ada"
    assert loop_school_key("Doe (Jane)/FEC") == "doe (jane)"
