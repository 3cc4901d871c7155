"""Convert JSON Schema documents to event contracts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators.frames import create_small_dataframe
from eventweir.sources.archives import SCHEMAS
from eventweir.validation.contracts import ALL_TYPES, ANY_MEMBER, ARRAY_ELEMENT

Schema = Mapping[str, Any]

_VALIDATION_KEYWORDS = {
    "type",
    "const",
    "enum",
    "pattern",
    "minLength",
    "maxLength",
    "minimum",
    "maximum",
    "format",
}
_STRUCTURE_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


def contract_fields(spark: SparkSession, schemas: Mapping[str, Schema]) -> DataFrame:
    """Build the `contract_fields` table from one JSON Schema per topic.

    A schema that a contract cannot fully express is rejected rather than partially enforced.
    """
    rows = [
        (topic, *row)
        for topic, schema in schemas.items()
        for row in _iter_nested_fields(schema, "")
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["contract_fields"])


def _iter_nested_fields(schema: Schema, path: str) -> Iterator[tuple]:
    _require_supported_schema(schema, path)
    prefix = f"{path}." if path else ""
    required_paths = {prefix + name for name in schema.get("required", [])}
    children = {
        prefix + name: member for name, member in schema.get("properties", {}).items()
    }
    if isinstance(schema.get("additionalProperties"), Mapping):
        children[prefix + ANY_MEMBER] = schema["additionalProperties"]
    if "items" in schema:
        children[path + ARRAY_ELEMENT] = schema["items"]
    for child_path, child_schema in children.items():
        yield _build_field_row(child_schema, child_path, child_path in required_paths)
        yield from _iter_nested_fields(child_schema, child_path)


def _build_field_row(schema: Schema, path: str, is_required: bool) -> tuple:
    types = schema.get("type", ALL_TYPES)
    enum = (
        [value for value in schema["enum"] if value is not None]
        if "enum" in schema
        else None
    )
    constraints = [
        schema.get(rule)
        for rule in ("pattern", "minLength", "maxLength", "minimum", "maximum")
    ]
    types = [types] if isinstance(types, str) else list(types)
    return (
        path,
        types,
        is_required,
        schema.get("const"),
        enum,
        *constraints,
        schema.get("format"),
    )


def _require_supported_schema(schema: Schema, path: str) -> None:
    """Raise ValueError if a contract cannot enforce the schema.

    Contracts forbid additional properties on the root record and array elements, allow them on
    other objects, and match patterns against the whole string.
    """
    unsupported = (
        schema.keys()
        - _VALIDATION_KEYWORDS
        - _STRUCTURE_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    is_closed = not path or path.endswith(ARRAY_ELEMENT)
    if "properties" in schema and schema.get("additionalProperties", True) is is_closed:
        unsupported.add("additionalProperties")
    pattern = schema.get("pattern", "^$")
    if not (pattern.startswith("^") and pattern.endswith("$")):
        unsupported.add("pattern")
    if unsupported:
        raise ValueError(
            f"cannot enforce {', '.join(sorted(unsupported))} as given at {path or '$'}"
        )
