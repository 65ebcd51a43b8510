"""Extraction from mixed-shape JSON text.

A document is parsed once with ``from_json`` into a struct whose leaves are all
strings: a JSON string gives its unescaped value, a number, boolean, object or array
gives its JSON text, and JSON null or a missing key gives NULL. Malformed text, bare
values and top-level arrays give NULL everywhere. Nested objects are kept as text and
parsed again only where a nested path is read, so one odd shape never blanks the
other fields of a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.casts import decimal_to_int, is_decimal_text, json_double


_END = "__end"


def text_struct(keys: list[str]) -> T.StructType:
    """Struct schema with one string leaf per top-level key."""
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys])


def parse_object(col: Column, keys: list[str]) -> Column:
    """Parse JSON object text once into a struct of string leaves for ``keys``.

    The text is read as the first element of an array whose second one marks its end, so
    only one complete object in double quotes, with nothing after it, gives a value.
    """
    pair = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_END}":"1"}}]')),
                       T.ArrayType(text_struct([*keys, _END])), {"allowSingleQuotes": "false"})
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1))[_END] == "1"), F.get(pair, F.lit(0)))


def complete_json(col: Column, kind: T.DataType) -> Column:
    """JSON text of any shape parsed as ``kind``; NULL unless it is complete.

    The text is read as the first field of an object whose last field marks the end, so
    an answer that was cut off never gives a part of its rows.
    """
    whole = T.StructType([T.StructField("value", kind), T.StructField(_END, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), col, F.lit(f',"{_END}":"1"}}')), whole, {"allowSingleQuotes": "false"})
    return F.when(parsed[_END] == "1", parsed["value"])


def nested_text(parent_text: Column, key: str) -> Column:
    """Text of ``key`` inside a nested object held as JSON text."""
    return F.from_json(parent_text, text_struct([key]))[key]


def first_present(cols: list[Column]) -> Column:
    """First non-NULL of several path texts, in priority order ('' wins over NULL)."""
    return F.coalesce(*cols)


def first_int(cols: list[Column]) -> Column:
    """First path text that reads as an integer (decimal text, rounded half away from zero)."""
    return F.coalesce(*[decimal_to_int(c) for c in cols])


def amount_or_sum(amount_text: Column, items_text: Column, item_key: str = "Amount") -> Column:
    """A scalar amount, else the sum of the amounts of a nested list.

    The scalar wins whenever it reads as a number, zero included. Otherwise each list
    element's ``item_key`` is read as a number and unusable ones are skipped; the sum
    is NULL when no element is usable or the list is missing, empty or not a list.
    The sum runs in list order, seeded with NULL.
    """
    elements = F.from_json(items_text, T.ArrayType(T.StringType()))
    values = F.transform(elements, lambda e: json_double(nested_text(e, item_key)))
    total = F.aggregate(values, F.lit(None).cast("double"),
                        lambda acc, x: F.coalesce(acc + x, acc, x))
    return F.coalesce(json_double(amount_text), total)


def object_problem(col: Column) -> Column:
    """Why JSON object text cannot be used: 'null', 'empty', 'malformed', or NULL if fine.

    Truncated text, bare values, top-level arrays and text after the object are malformed.
    """
    blank = F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "") == ""
    return (F.when(col.isNull(), "null")
            .when(blank, "empty")
            .when(parse_object(col, []).isNull(), "malformed"))


__all__ = ["text_struct", "parse_object", "complete_json", "nested_text", "first_present", "first_int",
           "amount_or_sum", "object_problem", "is_decimal_text"]
