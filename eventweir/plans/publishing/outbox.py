"""Outbox publisher that wraps application drafts in an event envelope and sends them to their topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    unix_micros,
    when,
)

from eventweir.domains import ENVELOPE_FIELDS
from eventweir.functions.columns import (
    evaluate_once,
    nested_literal,
    is_non_empty,
    alias_columns,
)
from eventweir.functions.envelope import deterministic_id
from eventweir.functions.json_values import (
    DOCUMENT,
    may_be_lossy,
    members,
    escape_lossy_values,
    unescape_lossy_values,
    with_document,
)
from eventweir.functions.times import utc_date, format_utc_instant
from eventweir.jobs import job
from eventweir.operators.frames import (
    create_small_dataframe,
    with_columns_evaluated_once,
)
from eventweir.operators.timeline import Timeline, running_count
from eventweir.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_PRODUCER_SETTINGS,
    ProducerSettings,
    Settings,
)
from eventweir.sources.archives import read_table, spread_single_file, stream_table
from eventweir.sources.messages import SENDS_FOLDER, send_messages
from eventweir.sources.scratch import materialize_with_metrics
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import require_same_source
from eventweir.streaming.runner import (
    BatchId,
    append_once,
    split_into_ordered_steps,
    run_batches,
)
from eventweir.validation.contracts import Contracts, load_contracts

OUTBOX_TABLE = "outbox_drafts"
DRAFT_ORDER = ("queued_at", "draft_id")

_SENT_SCHEMA = """
    message_key string, message_value string, queued_at timestamp, draft_id bigint,
    send string, topic string, partition_no bigint"""


class MissingKeyError(ValueError):
    """Raised in strict mode when a draft has no partition key."""


def topics_by_event_type(contracts: Contracts) -> dict[str, str]:
    """Map event types to topics using the constant `event_type` declared in each topic's contract."""
    fields = {
        topic: contract.members.get("event_type")
        for topic, contract in contracts.items()
    }
    return {
        f.const_value: topic
        for topic, f in fields.items()
        if f and f.const_value is not None
    }


def _encode_message_value(producer: ProducerSettings) -> Column:
    """Encode the envelope, then the remaining body fields, as compact JSON, preserving their order and exact values."""
    producer_fields = ("producer_version", "schema_version", "source_system")
    values = [
        lit(getattr(producer, name)) if name in producer_fields else col(name)
        for name in ENVELOPE_FIELDS
    ]
    envelope_names = lit(list(ENVELOPE_FIELDS))
    envelope_values = array(*[value.cast("variant") for value in values])

    def build_json(body_names: Column) -> Column:
        body_values = transform(
            body_names, lambda name: element_at("sent_members", name)
        )
        names = concat(envelope_names, body_names)
        values = concat(envelope_values, body_values)
        return to_json(map_from_arrays(names, values))

    def unescape_if_needed(json_text: Column) -> Column:
        return when(isnull("shielded_body"), json_text).otherwise(
            unescape_lossy_values(json_text)
        )

    body_names = json_object_keys(coalesce("shielded_body", "body"))
    return evaluate_once(
        evaluate_once(array_except(body_names, envelope_names), build_json),
        unescape_if_needed,
    )


def encode_drafts(
    drafts: DataFrame, topics: Mapping[str, str], producer: ProducerSettings
) -> DataFrame:
    """Return each draft's outcome with either its encoded message or the original row in `rejected_draft`.

    Generated IDs are derived deterministically from the draft, so a resent message is an exact
    duplicate that consumers can drop.
    """
    topic = try_element_at(
        nested_literal(topics, "map<string, string>"), col("event_type")
    )
    outcome = (
        when(col("partition_key").isNull(), "missing_key")
        .when(topic.isNull(), "unknown_type")
        .when(isnull(DOCUMENT), "bad_body")
        .otherwise("published")
    )
    id_components = [lit(producer.source_system), "draft_id", unix_micros("queued_at")]
    fallback_trace_id = deterministic_id(lit("trace"), *id_components)
    envelope = {
        "event_time": format_utc_instant(coalesce("event_time", "queued_at")),
        "ingestion_time": format_utc_instant("queued_at"),
        "event_id": deterministic_id("event_type", *id_components),
        "trace_id": when(is_non_empty("trace_id"), col("trace_id")).otherwise(
            fallback_trace_id
        ),
    }
    needs_escaping = isnotnull(DOCUMENT) & may_be_lossy("body")
    parsed = with_columns_evaluated_once(
        with_document(drafts, "body"),
        shielded_body=when(needs_escaping, escape_lossy_values("body")),
    )
    parsed = with_columns_evaluated_once(
        parsed,
        sent_members=members(coalesce(try_parse_json("shielded_body"), DOCUMENT)),
    )
    with_envelope = parsed.withColumns(
        {"outcome": outcome, "draft": struct(*drafts.columns), **envelope}
    )
    message_cols = {
        "topic": topic,
        "message_key": col("partition_key"),
        **{name: col(name) for name in envelope},
        "message_value": _encode_message_value(producer),
    }
    is_published = col("outcome") == "published"
    return with_envelope.select(
        "draft_id",
        "outcome",
        *[
            when(is_published, value).alias(name)
            for name, value in message_cols.items()
        ],
        *alias_columns(
            queued_at=col("queued_at"), rejected_draft=when(~is_published, col("draft"))
        ),
    )


def rejected_drafts(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine", "rejected_drafts", "queued_date")


def read_sent_drafts(warehouse: Warehouse) -> DataFrame:
    """Read outbox messages from the file sink, adding a `key_sequence` number per topic and key."""
    send_dirs = [
        name
        for name in warehouse.root.entries(SENDS_FOLDER)
        if name.startswith("send=outbox-")
    ]
    messages = create_small_dataframe(warehouse.spark, [], _SENT_SCHEMA)
    if send_dirs:
        reader = warehouse.spark.read.schema(_SENT_SCHEMA).option(
            "basePath", warehouse.path(SENDS_FOLDER)
        )
        messages = reader.parquet(
            *[warehouse.path(SENDS_FOLDER, name) for name in send_dirs]
        )
    timeline = Timeline.of(
        messages, ["topic", "message_key"], ["send", *DRAFT_ORDER], like=messages
    )
    return timeline.running(key_sequence=running_count()).rows


def _require_partition_keys(missing_key_count: int) -> None:
    if missing_key_count:
        raise MissingKeyError(
            f"{missing_key_count} drafts have no partition_key; nothing more is sent"
        )


@job
def publish_outbox_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    producer: ProducerSettings = DEFAULT_PRODUCER_SETTINGS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish new outbox drafts to their domain topics and return the outcome of every draft.

    The outbox is read as a stream, so each run processes only new files, including any late-arriving
    drafts. Pending drafts are published in queue order, in batches of `max_records_per_batch`. Drafts
    with a missing key, unknown type or malformed body are quarantined. If `strict` is set, a missing
    key fails the run before anything is sent.

    The returned outcomes depend only on the drafts and are evaluated lazily.
    """
    topics = topics_by_event_type(load_contracts(spark, data_dir, settings))
    if strict:
        _require_partition_keys(
            read_table(spark, data_dir, OUTBOX_TABLE)
            .filter("partition_key is null")
            .count()
        )
    warehouse = Warehouse(spark, settings.warehouse)
    quarantine = rejected_drafts(warehouse)

    def publish_batch(drafts: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(quarantine):
            return
        require_same_source(quarantine, batch_id.stream)
        missing_key_count = count_if(col("outcome") == "missing_key")
        encoded, metrics = materialize_with_metrics(
            encode_drafts(drafts, topics, producer), keyless=missing_key_count
        )
        _require_partition_keys(metrics["keyless"] if strict else 0)
        messages = encoded.filter("outcome = 'published'").select(
            "topic", "message_key", "message_value", *DRAFT_ORDER
        )
        send_id = f"outbox-{batch_id.number:010d}-{batch_id.step:06d}"
        send_messages(send_id, messages, DRAFT_ORDER, warehouse, settings, producer)
        rejected = encoded.filter("outcome != 'published'").select(
            "rejected_draft.*", "outcome"
        )
        append_once(
            quarantine,
            rejected.withColumn("queued_date", utc_date("queued_at")),
            batch_id,
        )

    draft_stream = spread_single_file(
        stream_table(spark, data_dir, OUTBOX_TABLE, max_files=None),
        data_dir,
        OUTBOX_TABLE,
    )
    run_batches(
        "outbox",
        draft_stream,
        split_into_ordered_steps("queued_at", publish_batch, warehouse, settings),
        warehouse,
        settings,
    )
    drafts = spread_single_file(
        read_table(spark, data_dir, OUTBOX_TABLE), data_dir, OUTBOX_TABLE
    )
    return encode_drafts(drafts, topics, producer).drop("queued_at", "rejected_draft")
