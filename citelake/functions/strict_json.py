"""Strict JSON parsing with `from_json`.

By default, `from_json` accepts single quotes and `NaN`, returns partial results, and ignores anything
after the first value. A landed file must be accepted or rejected as a whole, so the text is parsed inside a
wrapper object that ends in a checksum. The parser only reaches the checksum without an error if the text
is exactly one JSON value.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from citelake.functions.columns import let
from citelake.schemas import LONG, TEXT, struct_schema

# Matches every JSON object, because a string field accepts any value, and rejects all other JSON types.
ANY_OBJECT_SCHEMA = struct_schema(id=TEXT)

# Lift the parser's default limits: 20 million characters per string, 1,000 digits and 1,000 nesting levels.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Spark cannot serialize a value nested deeper than this back to a string. The limit is not configurable.
MAX_COPY_DEPTH = 1000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
    **UNLIMITED_JSON_OPTIONS,
}
_STRING_MARKER = " "

# Group 1: everything up to the next number that is not a plain integer, skipping strings. Group 2: that number.
_INEXACT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)([-+.\deE]++)'
)
_NUMBER_MARKER = secrets.token_hex(8)


def parse_strict(
    text: Column, data_type: DataType, max_depth: int | None = None
) -> Column:
    """Return a struct with the parsed `value`, or null unless `text` is exactly one JSON value of `data_type`.

    The struct distinguishes a valid JSON `null` from rejected input.
    """
    wrapper_schema = struct_schema(values=ArrayType(data_type), seal=LONG, refused=TEXT)
    options = _STRICT_JSON_OPTIONS | (
        {"maxNestingDepth": str(max_depth)} if max_depth else {}
    )

    def parse(bound_text: Column) -> Column:
        checksum = xxhash64(bound_text)
        wrapped = concat(
            lit('{"values":['),
            bound_text,
            lit('],"seal":'),
            checksum.cast("string"),
            lit("}"),
        )

        def unwrap(result: Column) -> Column:
            is_valid = (
                result["refused"].isNull()
                & (result["seal"] == checksum)
                & (size(result["values"]) == 1)
            )
            return when(is_valid, struct(get(result["values"], 0).alias("value")))

        return let(from_json(wrapped, wrapper_schema, options), unwrap)

    return let(text, parse)


def matches_schema(text: Column, data_type: DataType) -> Column:
    """Check whether `text` is exactly one JSON value of `data_type`. Any valid JSON matches the string type."""
    return parse_strict(text, data_type).isNotNull()


def quote_numbers(text: Column) -> Column:
    """Quote numbers with a fraction or exponent in valid JSON, so `from_json` does not round them to a double."""
    return regexp_replace(text, _INEXACT_NUMBER_PATTERN, '$1"$2"')


def split_preserving_numbers(text: Column, split: Callable[[Column], Column]) -> Column:
    """Split valid JSON into object strings with `split`, preserving the original formatting of every number."""
    escaped = regexp_replace(
        text, _INEXACT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}<$2>{_NUMBER_MARKER}"'
    )
    open_marker = lit(f'"{_NUMBER_MARKER}<')
    close_marker = lit(f'>{_NUMBER_MARKER}"')
    return transform(
        split(escaped), lambda part: replace(replace(part, open_marker), close_marker)
    )


def mark_strings(text: Column) -> Column:
    """Mark each JSON key and string by adding a space after every quote. Spaces outside strings have no effect.

    When read as strings, `"12"` and `12` are identical. After marking, the first character identifies the type.
    """
    return replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))


def marked_key(key: str) -> str:
    """Return `key` as it appears in marked JSON."""
    return _STRING_MARKER + key


def unmark_string(marked: Column) -> Column:
    """Restore a key or string from marked JSON to its original value."""
    return replace(substr(marked, lit(2)), lit(f'"{_STRING_MARKER}'), lit('"'))


def marked_type(value: Column) -> Column:
    """Return the JSON type of a value that was read as a string from marked JSON."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
