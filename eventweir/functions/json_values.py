"""Strict JSON parsing and field access using Spark's VARIANT type.

Spark's built-in accessors are lenient: they coerce "5" to a number and 5 to a string, and ignore
trailing content after the first value. These helpers return null on malformed input or a type mismatch.

Parse with `with_document`, then extract fields from the column it adds.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    replace,
    rint,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from eventweir.functions.columns import (
    ColumnOrName,
    evaluate_once,
    to_column,
    nested_literal,
)
from eventweir.functions.times import parse_instant

DOCUMENT = "document"

# JSON type names, keyed by the first three letters of the schema_of_variant result.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}

# Input is parsed as the first element of an array whose second element contains this unguessable
# key. Finding the sentinel at that index proves the input was a single value and was fully consumed.
_SENTINEL = f"seal{secrets.token_hex(8)}"

# A variant stores numbers with an exponent or over 38 digits as doubles, and cannot represent lone
# surrogates. This pattern matches every input containing either, but may have false positives.
_LOSSY_VALUE_PATTERN = r"[:,\[][ \t\r\n]*+-?\d(?:[\d.]{30}|[\d.]*+[eE])|\\u[dD]"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_NEXT_LONE_SURROGATE_PATTERN = (
    r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)\\u"
)


def _parse_with_sentinel(text: Column) -> Column:
    is_object = text.startswith("{") | text.rlike(r"\A[ \t\r\n]*\{")
    return when(
        is_object, try_parse_json(concat(lit("["), text, lit(f',{{"{_SENTINEL}":0}}]')))
    )


def _unwrap_document(parsed: Column) -> Column:
    has_sentinel = try_variant_get(parsed, f"$[1].{_SENTINEL}", "variant").isNotNull()
    return when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))


def with_document(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add `DOCUMENT`: the text as a variant, null unless it is one object without repeated names.

    The parser runs inside a generator, where no later filter can make Catalyst repeat it.
    """
    parsed = df.withColumn(
        DOCUMENT, explode(array(_parse_with_sentinel(to_column(text))))
    )
    return parsed.withColumn(DOCUMENT, _unwrap_document(col(DOCUMENT)))


def with_properties(events: DataFrame) -> DataFrame:
    """Parse `event_properties` into `DOCUMENT`; null or malformed JSON yields no fields."""
    return with_document(events, "event_properties")


def parse_object(text: ColumnOrName) -> Column:
    """Parse like `with_document`, but as a single expression. Slower, so use it only on small inputs."""
    return evaluate_once(_parse_with_sentinel(to_column(text)), _unwrap_document)


def may_be_lossy(text: ColumnOrName) -> Column:
    """Return true if parsing the JSON as a variant might alter a value, which is rare."""
    return to_column(text).rlike(_LOSSY_VALUE_PATTERN)


def quote_numbers(text: ColumnOrName, prefix: str = "") -> Column:
    """Quote every number in valid JSON, with an optional prefix, so that parsing preserves its digits."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{prefix}$2"')


def escape_lossy_values(text: ColumnOrName) -> Column:
    """In valid JSON, encode values that a variant might alter as tagged strings. Reversed by `unescape_lossy_values`."""
    return regexp_replace(
        quote_numbers(text, f"{_SENTINEL}n"),
        _NEXT_LONE_SURROGATE_PATTERN,
        f"$1{_SENTINEL}u",
    )


def unescape_lossy_values(text: Column) -> Column:
    return replace(
        regexp_replace(text, f'"{_SENTINEL}n([^"]*)"', "$1"),
        lit(f"{_SENTINEL}u"),
        lit("\\u"),
    )


def minify_json(text: ColumnOrName, path: str = "$") -> Column:
    """Extract `path` from valid JSON, removing whitespace and redundant escapes while preserving values exactly."""
    return unescape_lossy_values(
        to_json(
            try_variant_get(try_parse_json(escape_lossy_values(text)), path, "variant")
        )
    )


def members(document: ColumnOrName = DOCUMENT) -> Column:
    """Cast a JSON object to a map of field names to variant values."""
    return to_column(document).try_cast("map<string, variant>")


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    prefix = substring(schema_of_variant(value), 1, 3)
    return try_element_at(nested_literal(_JSON_TYPES, "map<string, string>"), prefix)


def is_whole_number(value: ColumnOrName) -> Column:
    """Return true for numbers with no fractional part, including forms such as 1.0 and 1e2."""
    variant_type = schema_of_variant(value)
    double_value = to_column(value).try_cast("double")
    return (
        when(variant_type == "BIGINT", True)
        .when(variant_type == "DOUBLE", rint(double_value) == double_value)
        .otherwise(variant_type.endswith(",0)"))
    )


def member(name: str, data_type: str = "variant") -> Column:
    """Extract a top-level field of `DOCUMENT`. As a variant, it is null only if the field is missing."""
    return try_variant_get(DOCUMENT, f'$["{name}"]', data_type)


def string_member(name: str) -> Column:
    return when(schema_of_variant(member(name)) == "STRING", member(name, "string"))


def boolean_member(name: str) -> Column:
    return when(schema_of_variant(member(name)) == "BOOLEAN", member(name, "boolean"))


def number_member(name: str) -> Column:
    return when(json_type(member(name)) == "number", member(name, "double"))


def string_value(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def int_value(value: Column) -> Column:
    """Cast a variant to int; null unless it is a whole number that fits in 32 bits."""
    return when(is_whole_number(value), value.try_cast("int"))


def instant_value(value: Column) -> Column:
    """Parse a variant as a wire-format timestamp. Only strings can match, so no type check is needed."""
    return parse_instant(value.try_cast("string"))
