"""Streaming current-state tables with one row per entity: sessions, orders and devices.

Each new event is mapped to the table's schema, and an associative aggregation merges the rows.
A batch appends one partial aggregate per changed entity without reading the existing data
(see `operators.folds`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from eventweir.domains import ACTIVITY, ORDER, TELEMETRY, Domain
from eventweir.functions.business import has_action_type, severity
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import SECOND, utc_date
from eventweir.jobs import job
from eventweir.operators.events import EVENT_ORDER
from eventweir.operators.folds import AggregationSpec, read_current_rows, aggregate_each
from eventweir.operators.frames import union_all
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_catalog, stream_table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.memory import EVENT, FACT, explode_facts, deduplicate_stream
from eventweir.streaming.runner import BatchId, append_once, run_batches

SESSIONS_TABLE = "silver_user_sessions"
# Stored columns used only to merge and partition sessions.
SESSION_INTERNAL_COLUMNS = ("first_event", "last_event", "last_date")

_SESSION_KEYS = ("user_id", "session_id")
_DEVICE_METRIC_KEYS = ("device_id", "metric_name")
_ORDER_STATE_COLUMNS = (
    "user_id",
    "merchant_id",
    "order_status",
    "payment_status",
    "order_currency",
    "net_amount",
)
_LATEST_VALUE_SQL = f"max_by({{}}, struct({', '.join(EVENT_ORDER)}))"

_SESSION_MERGE_SPEC = AggregationSpec(
    _SESSION_KEYS,
    {
        "session_start": "min(first_event.event_time)",
        "session_end": "max(last_event.event_time)",
        "duration_seconds": (
            f"(unix_micros(max(last_event.event_time)) - unix_micros(min(first_event.event_time))) / {SECOND}"
        ),
        **aggregate_each("sum({})", "event_count", "distinct_pages"),
        "purchased": "max(purchased)",
        "entry_page": "min_by(entry_page, first_event)",
        "exit_page": "max_by(exit_page, last_event)",
        **aggregate_each("min_by({}, first_event)", "channel", "platform", "region"),
        "first_event": "min(first_event)",
        **aggregate_each("max({})", "last_event", "last_date"),
    },
)
_ORDER_MERGE_SPEC = AggregationSpec(
    ["order_id"],
    {
        **aggregate_each(
            _LATEST_VALUE_SQL,
            "event_id",
            "event_time",
            "ingestion_time",
            *_ORDER_STATE_COLUMNS,
        ),
        "first_event_time": "min(first_event_time)",
        "event_count": "sum(event_count)",
        "last_date": "max(last_date)",
    },
)
_DEVICE_MERGE_SPEC = AggregationSpec(
    _DEVICE_METRIC_KEYS,
    {
        **aggregate_each(
            _LATEST_VALUE_SQL, *EVENT_ORDER, "metric_value", "app_version", "severity"
        ),
        **aggregate_each("sum({})", "readings", "total_value"),
        **aggregate_each("max({})", "max_value", "last_critical_time", "last_date"),
    },
)


def _update_entity_table(
    table_name: str,
    facts: DataFrame,
    to_entity_rows: Callable[[DataFrame], DataFrame],
    merge_spec: AggregationSpec,
    settings: Settings,
) -> DataFrame:
    """Deduplicate a stream of facts, merge them into the silver table and return its current rows."""
    warehouse = Warehouse(facts.sparkSession, settings.warehouse)
    table = warehouse.table("silver", table_name, "last_date")

    def process_batch(new_facts: DataFrame, batch: BatchId) -> None:
        append_once(
            table, merge_spec.apply(to_entity_rows(new_facts)), batch, merge_spec.marks
        )

    run_batches(
        table_name, deduplicate_stream(facts), process_batch, warehouse, settings
    )
    return read_current_rows(table)


def _stream_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings, domain: Domain
) -> DataFrame:
    return stream_table(spark, data_dir, domain.archive, settings.max_files_per_batch)


def build_user_sessions(events: DataFrame) -> DataFrame:
    """Build the session table's rows in a single batch from deduplicated activity events."""
    facts = _to_session_facts(events)
    is_event = col(FACT) == EVENT
    return _SESSION_MERGE_SPEC.apply(
        _to_partial_sessions(
            union_all([facts.filter(is_event), facts.filter(~is_event).distinct()])
        )
    )


def _to_session_facts(events: DataFrame) -> DataFrame:
    inputs = events.select(
        *EVENT_ORDER,
        *_SESSION_KEYS,
        "action_type",
        "page",
        "channel",
        "platform",
        "region",
    )
    return explode_facts(inputs, page=[*_SESSION_KEYS, "page"])


def _to_partial_sessions(facts: DataFrame) -> DataFrame:
    """Map each event to a single-event session, and each new page in a session to a page count of 1."""
    is_event = col(FACT) == EVENT
    sort_key = when(is_event, struct(*EVENT_ORDER))
    return facts.select(
        "*",
        *alias_columns(
            event_count=is_event.cast("int"), distinct_pages=(~is_event).cast("int")
        ),
        *alias_columns(
            first_event=sort_key,
            entry_page=col("page"),
            last_event=sort_key,
            exit_page=col("page"),
        ),
        *alias_columns(
            purchased=has_action_type("purchase_complete"),
            last_date=utc_date("event_time"),
        ),
    )


@job
def silver_user_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream activity events into one row per user and session id.

    Sessions are defined by these ids only, with no inactivity timeout. Each page of a session has
    its own streaming state entry, so the row size stays constant even if a session never ends.
    """
    facts = _to_session_facts(_stream_deliveries(spark, data_dir, settings, ACTIVITY))
    return _update_entity_table(
        SESSIONS_TABLE, facts, _to_partial_sessions, _SESSION_MERGE_SPEC, settings
    ).drop(*SESSION_INTERNAL_COLUMNS)


@job
def orders_current_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream order events into a table of each order's current state.

    State comes from the latest event by event time; a late, stale event is counted but doesn't overwrite it.
    """

    def to_partial_orders(events: DataFrame) -> DataFrame:
        initial_aggregates = alias_columns(
            first_event_time=col("event_time"),
            event_count=lit(1),
            last_date=utc_date("event_time"),
        )
        return events.select("*", *initial_aggregates)

    events = _stream_deliveries(spark, data_dir, settings, ORDER).select(
        *EVENT_ORDER, "order_id", *_ORDER_STATE_COLUMNS
    )
    orders = _update_entity_table(
        "silver_current_orders", events, to_partial_orders, _ORDER_MERGE_SPEC, settings
    )
    return orders.drop("ingestion_time", "last_date")


@job
def device_state_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream telemetry into each device's latest reading, severity and totals per metric.

    Severity comes from the metric catalog, not from the producer.
    """
    catalog = read_catalog(spark, data_dir, "metric_catalog")

    def to_partial_device_states(readings: DataFrame) -> DataFrame:
        value = col("metric_value")
        return readings.join(catalog, "metric_name", "left").select(
            *readings.columns,
            *alias_columns(
                severity=severity(value),
                readings=lit(1),
                total_value=value,
                max_value=value,
            ),
            when(value >= col("critical_at"), col("event_time")).alias(
                "last_critical_time"
            ),
            utc_date("event_time").alias("last_date"),
        )

    readings = _stream_deliveries(spark, data_dir, settings, TELEMETRY)
    readings = readings.select(
        *EVENT_ORDER, *_DEVICE_METRIC_KEYS, "metric_value", "app_version"
    )
    return _update_entity_table(
        "silver_device_state",
        readings,
        to_partial_device_states,
        _DEVICE_MERGE_SPEC,
        settings,
    ).select(
        *_DEVICE_METRIC_KEYS,
        "readings",
        (col("total_value") / col("readings")).alias("mean_value"),
        "max_value",
        col("event_time").alias("last_time"),
        col("metric_value").alias("last_value"),
        col("app_version").alias("last_app_version"),
        col("severity").alias("last_severity"),
        "last_critical_time",
    )
