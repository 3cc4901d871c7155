"""Upsert raw payment messages into the current payments table."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from eventweir.domains import PAYMENT
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.events import EVENT_ORDER, get_latest_events
from eventweir.operators.merge import upsert_winners
from eventweir.operators.skew import filter_by_keys
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize_with_count, materialize_with_metrics
from eventweir.sources.tables import FOLDER_COLUMN, Table
from eventweir.sources.topics import read_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import BatchId, process_new_files
from eventweir.validation.contracts import load_contracts
from eventweir.validation.intake import take_in
from eventweir.validation.records import Validator

_STATE_COLUMNS = ("order_id", "payment_status", "currency", "payment_amount")
_INPUT_COLUMNS = ("payment_id", *EVENT_ORDER, *_STATE_COLUMNS)


def _build_payment_states(events: DataFrame, *, archived: bool) -> DataFrame:
    states = get_latest_events(events, ["payment_id"], *_STATE_COLUMNS)
    return states.withColumns(
        {"archived": lit(archived), "last_date": utc_date("event_time")}
    )


def _merge_archived_deliveries(
    table: Table, archive: DataFrame, deliveries: DataFrame
) -> None:
    """Upsert new archive deliveries. The archived version of an event replaces one merged from the topic."""
    if table.folders():
        deliveries, count = materialize_with_count(deliveries)
        topic_states = (
            table.read(located=True)
            .filter("not archived")
            .select("payment_id", "event_id", FOLDER_COLUMN)
        )
        superseded, metrics = materialize_with_metrics(
            filter_by_keys(topic_states, deliveries, ["event_id"], count),
            folders=collect_set(FOLDER_COLUMN),
        )
        if metrics["count"]:
            unchanged = table.read(metrics["folders"]).join(
                superseded, "payment_id", "left_anti"
            )
            rebuilt = _build_payment_states(
                filter_by_keys(archive, superseded, ["payment_id"], metrics["count"]),
                archived=True,
            )
            table.replace(metrics["folders"], unchanged.unionByName(rebuilt))
    upsert_winners(
        table,
        _build_payment_states(deliveries, archived=True),
        ["payment_id"],
        EVENT_ORDER,
        operator.gt,
    )


@job
def payments_current_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the payment topic into the current payments table and report each payment's merge action.

    New payment archive files are ingested first. Events already in the archive are
    ignored, and a stale event never replaces a newer one, so the merge
    is idempotent.
    """
    topic = settings.topic(PAYMENT)
    contract = load_contracts(spark, data_dir, settings, needed_topics=[topic])[topic]
    warehouse = Warehouse(spark, settings.warehouse)
    table = warehouse.table("silver", "silver_current_payments", "last_date")

    def load_batch(deliveries: DataFrame, _: BatchId) -> None:
        _merge_archived_deliveries(
            table, read_events(spark, data_dir, PAYMENT), deliveries
        )

    process_new_files(
        table.name,
        data_dir,
        PAYMENT.archive,
        load_batch,
        warehouse,
        settings,
        _INPUT_COLUMNS,
    )
    previous_states = table.read().select(
        "payment_id",
        *alias_columns(
            previous_event=col("event_id"), previous_status=col("payment_status")
        ),
    )

    def merge_events(events: DataFrame) -> None:
        events, count = materialize_with_count(events.select(*_INPUT_COLUMNS))
        archived_ids = filter_by_keys(
            read_events(spark, data_dir, PAYMENT).select("event_id"),
            events,
            ["event_id"],
            count,
        )
        new_states = _build_payment_states(
            events.join(archived_ids.distinct(), "event_id", "left_anti"),
            archived=False,
        )
        upsert_winners(table, new_states, ["payment_id"], EVENT_ORDER, operator.gt)

    records = read_records(spark, data_dir, settings, [topic])
    take_in(records, PAYMENT, Validator({topic: contract}), warehouse, merge_events)
    action = (
        when(col("previous_event").isNull(), "inserted")
        .when(col("previous_event") != col("event_id"), "updated")
        .otherwise("unchanged")
    )
    merged = table.read().join(previous_states, "payment_id", "left")
    return merged.select(
        "payment_id",
        "event_id",
        "event_time",
        *_STATE_COLUMNS,
        "previous_status",
        action.alias("merge_action"),
    )
