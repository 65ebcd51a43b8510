"""String normalisers used as join keys.

All are native Spark expressions, so they run inside whole-stage codegen. Regular
expressions spell out their character classes (ASCII word characters, the five
whitespace characters) instead of relying on ``\\b``, ``\\s`` or ``$``, whose Java
meanings differ from the ones the keys are defined with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the keys define it: space, tab, newline, carriage return, form feed.
WS = r"[ \t\n\r\f]"
# Word characters as the keys define them: ASCII letters, digits and underscore.
WORD = r"[A-Za-z0-9_]"

# Markers of a trailing unit in a street address.
UNIT_MARKERS = ["ste", "suite", "unit", "fl", "floor", "rm", "room", "#"]

# Trailing school-type suffixes removed from institution names (one is removed).
SCHOOL_SUFFIXES = [
    "Elementary", "Middle", "High", "School for Equity", "School", "ES", "MS", "HS",
    "K-8", "K-5", "EES", "Children Center", "Children Centers",
    "SF Sch of the Arts A Public School",
]
# Trailing programme modifiers removed after the suffix (one is removed).
SCHOOL_MODIFIERS = ["Alternative", "Academic", "Traditional", "FEC", "SOTA"]


def _alternation(words: list[str]) -> str:
    escaped = []
    for w in words:
        escaped.append("".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in w))
    return "(" + "|".join(escaped) + ")"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing Unicode space separators (incl. no-break space).

    Tabs and line breaks are not spaces here and are kept.
    """
    return F.regexp_replace(col, r"^\p{Zs}+|\p{Zs}+$", "")


def is_blank(col: Column) -> Column:
    """True for NULL, empty, or only-space text."""
    return col.isNull() | (strip_spaces(col) == "")


def name_key(col: Column) -> Column:
    """Business name key: outer spaces stripped, then lowercased."""
    return F.lower(strip_spaces(col))


def address_key(col: Column) -> Column:
    """Street address key used for record linkage.

    1. lowercase and delete every period;
    2. the whole words ``street`` and ``str`` become ``st``;
    3. delete one trailing unit: whitespace, a marker, optional whitespace, a word,
       optional whitespace, up to the very end (earliest such start wins; the marker
       needs no word boundary, so ``100 steiner`` loses ``steiner``);
    4. strip outer spaces.
    """
    s = F.regexp_replace(F.lower(col), r"\.", "")
    s = F.regexp_replace(s, rf"(?<!{WORD})(street|str)(?!{WORD})", "st")
    s = F.regexp_replace(s, rf"{WS}+{_alternation(UNIT_MARKERS)}{WS}*{WORD}+{WS}*\z", "")
    return strip_spaces(s)


def school_name_key(col: Column) -> Column:
    """Institution-name key shared by the school directory and the waitlist sheet.

    1. ``.``, ``/`` and ``,`` become spaces;
    2. one trailing type suffix and the whitespace around it is removed, ignoring case
       (no word boundary: ``Adams`` loses ``ms``);
    3. the same for one trailing modifier;
    4. whitespace runs collapse to one space, outer spaces go, and the text is lowercased.
    """
    s = F.regexp_replace(col, r"[./,]", " ")
    s = F.regexp_replace(s, rf"(?i){WS}*{_alternation(SCHOOL_SUFFIXES)}{WS}*\z", "")
    s = F.regexp_replace(s, rf"(?i){WS}*{_alternation(SCHOOL_MODIFIERS)}{WS}*\z", "")
    s = F.regexp_replace(s, rf"{WS}+", " ")
    return F.lower(strip_spaces(s))


def label_code(col: Column, sep: str = "-") -> Column:
    """The code in a ``code-title`` label: text before the first separator, trimmed.

    Any Unicode white space at either end is removed; a label without the separator
    is returned whole (trimmed).
    """
    head = F.substring_index(col, sep, 1)
    return F.regexp_replace(head, r"^[\p{Z}\s]+|[\p{Z}\s]+$", "")


def recover_field(value: Column, concat_key: Column, prefix: Column, suffix: Column) -> Column:
    """Recover a blank field from the middle of ``prefix + field + suffix``.

    The trimmed value wins when it is not empty. Otherwise the field is the key less
    ``length(prefix)`` leading and ``length(suffix)`` trailing characters; NULL when
    any part is NULL or the key is shorter than prefix and suffix together.
    """
    trimmed = strip_spaces(value)
    middle_len = F.length(concat_key) - F.length(prefix) - F.length(suffix)
    middle = F.when(middle_len >= 0,
                    F.substring(concat_key, F.length(prefix) + 1, middle_len))
    return F.when(trimmed.isNotNull() & (trimmed != ""), trimmed).otherwise(middle)
