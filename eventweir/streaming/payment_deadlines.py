"""Join the order and payment streams to find orders that miss their payment deadline.

A stream-stream join evicts rows behind its watermark and cannot retract results. Instead, both
streams are written to one ledger, and each batch recomputes the orders it could have affected from
entries within 15 minutes of its events. Outcomes are appended, and readers use the latest revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from eventweir.domains import ORDER, PAYMENT
from eventweir.functions.business import has_order_status, has_payment_status
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import SECOND, seconds_between, shift_time, utc_date
from eventweir.jobs import job
from eventweir.operators.events import EVENT_ORDER, sortable_event_struct
from eventweir.operators.folds import AggregationSpec, read_current_rows, aggregate_each
from eventweir.operators.frames import union_all
from eventweir.operators.ranges import RangeSum, join_asof
from eventweir.operators.skew import filter_by_keys
from eventweir.operators.time_spans import read_time_span, read_time_spans
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.scratch import materialize_with_count, materialize_with_metrics
from eventweir.sources.tables import CommitMetadata
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import process_source_changes
from eventweir.streaming.memory import deduplicate_stream
from eventweir.streaming.runner import BatchId, append_once, run_batches

# Time allowed between order creation and payment capture. Must be less than a day.
DEADLINE_MICROS = 900 * SECOND

_TABLE_NAME = "gold_order_payment_outcomes"
_OUTCOME_MERGE_SPEC = AggregationSpec(
    ["order_event_id", "order_id", "created_time", "event_date"],
    aggregate_each(
        "max_by({}, revision)",
        "captures",
        "payment_id",
        "seconds_to_capture",
        "outcome",
        "revision",
    ),
)


def _is_overdue(latest_payment_micros: int | None) -> Column:
    return unix_micros("created_time") + DEADLINE_MICROS < lit(
        latest_payment_micros
    ).cast("bigint")


def compute_payment_outcomes(
    orders: DataFrame, captures: DataFrame, latest_payment_micros: int | None
) -> DataFrame:
    """Return the payment outcome of each order event, given payments up to `latest_payment_micros`."""
    created_micros = unix_micros("created_time")
    joined = join_asof(
        orders.select(
            col("event_id").alias("order_event_id"),
            "order_id",
            col("event_time").alias("created_time"),
        ),
        captures,
        ["order_id"],
        probe_at=created_micros,
        event_at=unix_micros("event_time"),
        ahead=True,
        nearest={"first": sortable_event_struct("payment_id")},
        totals={"captures": RangeSum(lit(1), far_end=created_micros + DEADLINE_MICROS)},
    )
    is_paid = col("captures") > 0
    outcome = when(is_paid, "paid").when(
        _is_overdue(latest_payment_micros), "timed_out"
    )
    return joined.select(
        "order_event_id",
        "order_id",
        "created_time",
        "captures",
        *alias_columns(
            payment_id=when(is_paid, col("first.payment_id")),
            seconds_to_capture=when(
                is_paid, seconds_between("created_time", "first.event_time")
            ),
            outcome=outcome.otherwise("waiting"),
            event_date=utc_date("created_time"),
        ),
    )


class _PaymentOutcomeTracker:
    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table("gold", _TABLE_NAME, "event_date")
        self._ledger = warehouse.table("ledgers", f"{_TABLE_NAME}_events", "event_date")

    def apply(self, new_events: DataFrame, batch: BatchId) -> None:
        previous_micros = lit(self._ledger.mark("newest_payment")).cast("bigint")
        payment_micros = when(col("kind") != "order", unix_micros("event_time"))
        new_events, metrics = materialize_with_metrics(
            new_events, newest=greatest(F.max(payment_micros), previous_micros)
        )
        entries = new_events.filter("kind != 'other'").withColumn(
            "event_date", utc_date("event_time")
        )
        append_once(self._ledger, entries, batch, {"newest_payment": metrics["newest"]})
        process_source_changes(self._ledger, self.table, self._revise)

    def _revise(self, new_entries: DataFrame, metadata: CommitMetadata) -> None:
        """Recompute outcomes for orders that have new events or have just passed their deadline."""
        latest_micros = self._ledger.mark("newest_payment")
        orders = captures = new_entries
        if self.table.exists:
            affected = union_all(
                [
                    self._orders_concerned(new_entries),
                    self._newly_overdue(latest_micros),
                ]
            )
            orders, order_count = materialize_with_count(
                affected.filter("kind = 'order'").distinct()
            )
            spans = orders.select(
                "event_time",
                shift_time("event_time", DEADLINE_MICROS).alias("deadline"),
            )
            captures = filter_by_keys(
                read_time_spans(self._ledger, "event_time", spans),
                orders,
                ["order_id"],
                order_count,
            )
        outcomes = compute_payment_outcomes(
            orders.filter("kind = 'order'"),
            captures.filter("kind = 'capture'"),
            latest_micros,
        )
        revisions = outcomes.withColumn(
            "revision", lit(self._ledger.current.number).cast("bigint")
        )
        self.table.append(
            revisions,
            {**metadata, **_OUTCOME_MERGE_SPEC.marks, "newest_payment": latest_micros},
        )

    def _orders_concerned(self, new_entries: DataFrame) -> DataFrame:
        lookback_spans = new_entries.select(
            shift_time("event_time", -DEADLINE_MICROS).alias("earliest"), "event_time"
        )
        candidates = read_time_spans(self._ledger, "event_time", lookback_spans)
        return filter_by_keys(
            candidates, new_entries, ["order_id"], new_entries.count()
        )

    def _newly_overdue(self, latest_micros: int | None) -> DataFrame:
        """Return the ledger entries whose deadlines the payment stream has passed since the last batch."""
        previous_micros = self.table.mark("newest_payment")
        if previous_micros is None or previous_micros == latest_micros:
            return self._ledger.read([] if previous_micros == latest_micros else None)
        return read_time_span(
            self._ledger,
            "event_time",
            previous_micros - DEADLINE_MICROS,
            latest_micros - DEADLINE_MICROS,
        )


@job
def order_payment_stream_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream orders and payments, and report whether each new order was paid within 15 minutes.

    An unpaid order is `waiting` until the payment stream has passed its deadline and `timed_out`
    after that. A late-arriving capture with an event time within the deadline still updates it to `paid`.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    tracker = _PaymentOutcomeTracker(warehouse)
    orders = (
        stream_table(spark, data_dir, ORDER.archive, settings.max_files_per_batch)
        .filter(has_order_status("created") & col("payment_required"))
        .select(*EVENT_ORDER, "order_id", lit("order").alias("kind"))
    )
    # Only the event time is needed for payment events other than captures.
    is_captured = has_payment_status("captured")
    details = [
        when(is_captured, col(name)).alias(name)
        for name in (*EVENT_ORDER[1:], "order_id", "payment_id")
    ]
    payments = stream_table(
        spark, data_dir, PAYMENT.archive, settings.max_files_per_batch
    ).select(
        "event_time",
        *details,
        when(is_captured, "capture").otherwise("other").alias("kind"),
    )
    run_batches(
        _TABLE_NAME,
        deduplicate_stream(union_all([orders, payments])),
        tracker.apply,
        warehouse,
        settings,
    )
    return read_current_rows(tracker.table).drop("event_date", "revision")
