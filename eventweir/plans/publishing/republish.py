"""Serialize archived events back into topic messages so that consumers can replay history."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from eventweir.domains import DOMAINS, Domain, FieldTypes
from eventweir.functions.columns import alias_columns
from eventweir.functions.json_values import DOCUMENT, minify_json, with_document
from eventweir.functions.times import format_utc_instant
from eventweir.jobs import job
from eventweir.operators.events import EVENT_ORDER
from eventweir.operators.frames import union_all
from eventweir.operators.timeline import Timeline, running_count
from eventweir.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_PRODUCER_SETTINGS,
    ProducerSettings,
    Settings,
)
from eventweir.sources.archives import read_events
from eventweir.sources.messages import send_messages
from eventweir.sources.warehouse import Warehouse
from eventweir.validation.contracts import Field, load_contracts


def serialize_event(event: Column, domain: Domain, contract: Field) -> Column:
    """Serialize an event struct to compact JSON. The row's `DOCUMENT` must hold its parsed properties.

    Null fields are written if the contract marks them nullable and omitted otherwise.
    """
    return _serialize_object(event.getField, domain.layout, contract)


def _serialize_object(
    get_field: Callable[[str], Column], schema: FieldTypes, contract: Field
) -> Column:
    """Serialize the fields in `schema` to a JSON object.

    `to_json` keeps either all nulls or none, so consecutive fields are grouped by null handling.
    """

    def classify_field(name: str) -> tuple[bool, bool]:
        is_scalar = isinstance(schema[name], str) and name != "event_properties"
        return (
            is_scalar,
            name in contract.members and "null" in contract.members[name].json_types,
        )

    parts = []
    for (is_scalar, is_nullable), names in groupby(schema, classify_field):
        if is_scalar:
            values = [
                (
                    format_utc_instant(get_field(n))
                    if schema[n] == "timestamp"
                    else get_field(n)
                ).alias(n)
                for n in names
            ]
            parts.append(
                to_json(
                    struct(*values), {"ignoreNullFields": str(not is_nullable).lower()}
                )
            )
            continue
        for name in names:
            json_text = _serialize_nested_value(
                get_field(name), schema[name], contract.members.get(name, Field())
            )
            json_text = coalesce(json_text, lit("null")) if is_nullable else json_text
            parts.append(concat(lit(f'{{"{name}":'), json_text, lit("}")))
    return _merge_json_objects(parts)


def _merge_json_objects(objects: list[Column]) -> Column:
    """Merge compact JSON objects into one. Newline is a safe delimiter because compact JSON has none."""
    lines = array_join(array_remove(array(*objects), "{}"), "\n")
    merged = replace(lines, lit("}\n{"), lit(","))
    return array_remove(array(merged, lit("{}")), "")[0]


def _serialize_nested_value(
    value: Column, field_type: str | FieldTypes, contract: Field
) -> Column:
    """Serialize an array of structs or the properties JSON, which is re-encoded only if it may not be compact."""
    if isinstance(field_type, str):
        return (
            when(isnull(DOCUMENT), None)
            .when(value.rlike(r"[\s\\]"), minify_json(value))
            .otherwise(value)
        )
    objects = transform(
        value,
        lambda item: _serialize_object(
            item.getField, field_type, contract.element or Field()
        ),
    )
    return concat(lit("["), array_join(objects, ","), lit("]"))


def read_sequenced_events(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated events and the headers of all deliveries, including duplicates.

    Each event has its header columns, a `key_sequence` and a struct named after its domain.
    Deduplication and sequence numbering share a single shuffle of the typed rows.
    """
    deliveries = union_all(
        read_events(spark, data_dir, domain).select(
            *alias_columns(
                topic=lit(settings.topic(domain)), message_key=col("partition_key")
            ),
            *EVENT_ORDER,
            struct(*domain.layout).alias(domain.name),
        )
        for domain in DOMAINS
    )
    headers = deliveries.select("topic", "message_key", *EVENT_ORDER)
    timeline = Timeline.of(
        deliveries, ["topic", "message_key"], EVENT_ORDER, like=headers
    )
    return timeline.without_ties().running(key_sequence=running_count()).rows, headers


@job
def archive_republish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    producer: ProducerSettings = DEFAULT_PRODUCER_SETTINGS,
) -> DataFrame:
    """Republish all archived events to their topics, deduplicated and in event order per key."""
    contracts = load_contracts(spark, data_dir, settings, needed_topics=settings.topics)

    def serialize_if_present(domain: Domain) -> Column:
        event = col(domain.name)
        return when(
            event.isNotNull(),
            serialize_event(event, domain, contracts[settings.topic(domain)]),
        )

    def encode(events: DataFrame) -> DataFrame:
        properties = coalesce(
            *[col(domain.name)["event_properties"] for domain in DOMAINS]
        )
        encoded = with_document(events, properties).withColumn(
            "message_value", coalesce(*map(serialize_if_present, DOMAINS))
        )
        return encoded.drop(DOCUMENT, *[domain.name for domain in DOMAINS])

    events, headers = read_sequenced_events(spark, data_dir, settings)
    send_id = f"archive-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}"
    warehouse = Warehouse(spark, settings.warehouse)
    sent_messages = send_messages(
        send_id,
        events,
        EVENT_ORDER,
        warehouse,
        settings,
        producer,
        like=headers,
        encode=encode,
    )
    return sent_messages.select(
        "topic", "event_id", "message_key", "key_sequence", "message_value"
    )
