"""Typed access to the JSON text in ``app_events.props``.

The text is put into a list in front of a mark made from its own hash.
The list only comes out as one object and the mark if the text is exactly
one JSON object: a second value, a stray bracket or cut-off text breaks it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as its standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_of_two(props: Column, kind: str, is_mark) -> Column:
    """The text parsed as ``kind``, if nothing but the mark follows it; else null."""
    key = F.xxhash64(props).cast("string")
    listed = F.from_json(F.concat(F.lit("["), props, F.lit(',{"'), key, F.lit('":0}]')), f"array<{kind}>", STRICT)
    # The one-element array lets the parsed list be used twice and made once.
    good = F.filter(F.array(listed), lambda x: (F.size(x) == 2) & is_mark(F.get(x, F.lit(1)), key))
    return F.get(F.get(good, F.lit(0)), F.lit(0))


def json_object(props: str | Column) -> Column:
    """The object's fields by name; null if the text is not one JSON object.

    An object that repeats a key inside a nested object also gives null."""
    return _first_of_two(_col(props), "map<string,variant>", F.map_contains_key)


def is_json_object_text(props: str | Column) -> Column:
    """True when the text is exactly one JSON object, white space around it allowed; false for null."""
    text = _col(props)
    value = _first_of_two(text, "string", lambda found, key: found == F.concat(F.lit('{"'), key, F.lit('":0}')))
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & value.isNotNull(), F.lit(False))


def _field(fields: Column, key: str, json_type: str, spark_type: str) -> Column:
    value = F.try_element_at(fields, F.lit(key))
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", spark_type))


def int_field(fields: Column, key: str, spark_type: str = "int") -> Column:
    """Integer JSON value of ``key`` (null when absent, another type or out of range)."""
    return _field(fields, key, "BIGINT", spark_type)


def bool_field(fields: Column, key: str) -> Column:
    return _field(fields, key, "BOOLEAN", "boolean")


def string_field(fields: Column, key: str) -> Column:
    return _field(fields, key, "STRING", "string")
