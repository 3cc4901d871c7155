"""Helpers to parse, validate, format and generate the nine envelope fields common to all events."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
)

from eventweir.domains import ENVELOPE_FIELDS
from eventweir.functions.columns import ColumnOrName, to_column
from eventweir.functions.json_values import (
    instant_value,
    int_value,
    member,
    string_value,
)
from eventweir.functions.times import format_utc_instant
from eventweir.operators.frames import with_columns_evaluated_once

# Format string for envelopes in audit logs.
ENVELOPE_FORMAT = (
    "EventEnvelope{eventId='%s', eventType='%s', eventTime=%s, ingestionTime=%s, "
    "producerVersion='%s', schemaVersion=%s, sourceSystem='%s', partitionKey='%s', traceId='%s'}"
)

_READERS_BY_TYPE = {
    "string": string_value,
    "int": int_value,
    "timestamp": instant_value,
}


def envelope_field(name: str) -> Column:
    """Extract an envelope field from a parsed record; null if it is missing or has the wrong type."""
    return _READERS_BY_TYPE[ENVELOPE_FIELDS[name]](member(name)).alias(name)


def with_envelope(parsed_df: DataFrame) -> DataFrame:
    """Add every `envelope_field` to parsed records, extracting each field only once."""
    extracted_df = with_columns_evaluated_once(
        parsed_df, **{name: member(name) for name in ENVELOPE_FIELDS}
    )
    return extracted_df.withColumns(
        {
            name: _READERS_BY_TYPE[field_type](col(name))
            for name, field_type in ENVELOPE_FIELDS.items()
        }
    )


def is_valid_envelope() -> Column:
    """Return true if no envelope column is null or blank and the schema version is positive."""
    presence_checks = [
        (
            col(name).rlike(r"\P{javaWhitespace}")
            if field_type == "string"
            else col(name).isNotNull()
        )
        for name, field_type in ENVELOPE_FIELDS.items()
    ]
    return coalesce(
        reduce(and_, presence_checks, col("schema_version") > 0), lit(False)
    )


def envelope_text() -> Column:
    """Format the envelope columns as an audit log string."""
    values = [
        format_utc_instant(name) if field_type == "timestamp" else name
        for name, field_type in ENVELOPE_FIELDS.items()
    ]
    return format_string(ENVELOPE_FORMAT, *values)


def deterministic_id(prefix: ColumnOrName, *key_cols: ColumnOrName) -> Column:
    """Build a `<prefix>_<32 hex digits>` id from `key_cols`, so that retries produce the same id."""
    parts = [to_column(part).cast("string") for part in (prefix, *key_cols)]
    return concat(to_column(prefix), lit("_"), md5(concat_ws("|", *parts)))
