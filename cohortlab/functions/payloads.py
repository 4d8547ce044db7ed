"""Strict parsing of JSON string columns. Malformed JSON never yields partial results."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_extract,
    to_json,
    transform,
    when,
)

from cohortlab.functions.columns import ColumnOrName, as_column, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Last key of the object that wraps a payload. Randomly generated so no payload can contain it.
_END_SENTINEL = uuid.uuid4().hex

# Fast-path patterns for the compact formats that nearly all payloads use. A regex match is several
# times cheaper than starting a JSON parser, so the parser is only used as a fallback.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_MEMBER_PATTERN = (
    rf"{_SIMPLE_STRING_PATTERN}:(?:{_SIMPLE_STRING_PATTERN}|{_NUMBER_PATTERN})"
)
_FLAT_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:,{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
)


def parse_json(col: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null for malformed input or a schema mismatch.

    By default, ``from_json`` ignores trailing content and reads a single object as a one-element
    array. To prevent this, the payload is parsed as the first member of a two-member wrapper
    object. A payload that closes the wrapper early drops the sentinel key, and one with trailing
    members adds a third key.
    """
    wrapped = concat(lit('{"":'), as_column(col), lit(f',"{_END_SENTINEL}":null}}'))
    parsed = from_json(wrapped, f"map<string, {data_type}>", _STRICT_JSON_OPTIONS)
    expected_keys = array(lit(""), lit(_END_SENTINEL))
    # Bind the result to a lambda variable so the JSON is parsed once, not once per reference.
    return transform(
        array(parsed), lambda m: when(map_keys(m) == expected_keys, m[""])
    )[0]


def json_string_fields(col: ColumnOrName, *keys: str) -> Column:
    """Extract ``keys`` from a JSON object into a struct of strings, parsing it only once."""
    return parse_json(col, f"struct<{', '.join(f'`{key}`: string' for key in keys)}>")


def json_number(col: ColumnOrName, key: str) -> Column:
    """Extract the number at ``key``, returning null if it is missing or not numeric."""
    fast_path = regexp_extract(
        col, rf'\A\{{"{re.escape(key)}":({_NUMBER_PATTERN})\}}\z', 1
    )
    return coalesce(
        fast_path.try_cast("double"), parse_json(col, f"struct<`{key}`: double>")[key]
    )


def is_json_object(col: ColumnOrName) -> Column:
    """Check whether the string is a single valid JSON object."""
    return (
        is_true(as_column(col).rlike(_FLAT_OBJECT_PATTERN))
        | json_string_fields(col, "_").isNotNull()
    )


def json_length(col: ColumnOrName) -> Column:
    """Return the number of elements in a JSON array."""
    return array_size(parse_json(col, "array<string>"))


def json_records(col: ColumnOrName, fields: str) -> Column:
    """Parse a JSON array into structs with the given ``fields``, preserving order.

    Non-object elements become null and keep their position. Only arrays containing such elements
    fall back to the slower per-element parsing.
    """
    record_schema = f"struct<{fields}>"
    parsed_per_element = transform(
        parse_json(col, "array<variant>"),
        lambda x: parse_json(to_json(x), record_schema),
    )
    return coalesce(parse_json(col, f"array<{record_schema}>"), parsed_per_element)


def first_json_number(col: ColumnOrName) -> Column:
    """Return the first element of a JSON array if numeric, regardless of the other elements."""
    first = get(parse_json(col, "array<string>"), 0).try_cast("double")
    return when(as_column(col).rlike(r"\A\s*\[\s*-?\d"), first)
