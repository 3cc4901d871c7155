"""Five-minute windows that are finalized once the watermark passes them.

Spark's built-in watermark advances once per batch and drops late rows, so its results depend on
batch boundaries. Here each event is checked against the watermark of the events ingested before
it, and late events are written to a separate table.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lit, unix_micros, when

from eventweir.domains import ACTIVITY
from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.functions.times import SECOND, utc_date
from eventweir.jobs import job
from eventweir.operators.arrival import aggregate_by_ingestion_time
from eventweir.operators.folds import aggregate_each
from eventweir.operators.frames import union_all
from eventweir.operators.skew import join_lookup
from eventweir.operators.time_spans import read_time_span
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.scratch import materialize_with_metrics
from eventweir.sources.tables import CommitMetadata
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import process_source_changes
from eventweir.streaming.gold import (
    ORDER_METRICS,
    WINDOW_MICROS,
    WindowMetrics,
    with_window,
)
from eventweir.streaming.memory import deduplicate_stream
from eventweir.streaming.runner import (
    BatchId,
    append_once,
    split_into_ordered_steps,
    run_batches,
)

_ACCEPTED_ACTIVITY_METRICS = WindowMetrics(
    name="gold_closed_activity_windows",
    domain=ACTIVITY,
    keys=("region",),
    inputs=("user_id",),
    measures=lambda: alias_columns(accepted_events=count("event_id")),
    folds=aggregate_each("sum({})", "accepted_events", "accepted_users"),
    distinct={"accepted_users": ["user_id"]},
)
_LIVE_ORDER_METRICS = replace(ORDER_METRICS, name="gold_live_order_metrics")
# Sentinel in epoch microseconds, earlier than any event time.
_MIN_TIME_MICROS = -(2**57)


def _max_time_micros(timestamp_column: str) -> Column:
    return coalesce(F.max(unix_micros(timestamp_column)), lit(_MIN_TIME_MICROS))


@dataclass(frozen=True)
class _WatermarkState:
    """The stream's ingestion-time and event-time progress, in microseconds.

    The next batch may contain more events ingested at `last_ingestion`. Their watermark is based on
    `settled`, the max event time ingested before then, so only `settled` can finalize a window.
    """

    last_ingestion: int = _MIN_TIME_MICROS
    newest: int = _MIN_TIME_MICROS
    settled: int = _MIN_TIME_MICROS

    def met_by_event(self) -> Column:
        is_ingested_later = unix_micros("ingestion_time") > self.last_ingestion
        return when(is_ingested_later, self.newest).otherwise(self.settled)

    def followed_by(self, batch_state: _WatermarkState) -> _WatermarkState:
        last_ingestion = max(self.last_ingestion, batch_state.last_ingestion)
        settled = max(
            state.newest if state.last_ingestion < last_ingestion else state.settled
            for state in (self, batch_state)
        )
        return _WatermarkState(
            last_ingestion, max(self.newest, batch_state.newest), settled
        )


class _WindowFinalizer:
    """Flags events as accepted or late in a ledger table, then derives `closed` windows and `late` events."""

    def __init__(
        self, spark: SparkSession, settings: Settings, metrics: WindowMetrics
    ) -> None:
        self._warehouse = warehouse = Warehouse(spark, settings.warehouse)
        self._settings, self._metrics = settings, metrics
        self._delay = settings.watermark_seconds * SECOND
        self._ledger = warehouse.table(
            "ledgers", f"{metrics.name}_events", "event_date"
        )
        self.late = warehouse.table(
            "quarantine", f"late_{metrics.domain.name}_events", "event_date"
        )
        self.closed = metrics.table(warehouse)

    def run(self, data_dir: str) -> None:
        deliveries = stream_table(
            self._warehouse.spark,
            data_dir,
            self._metrics.domain.archive,
            max_files=None,
        )
        events = deduplicate_stream(
            deliveries.select(*self._metrics.event_columns, "ingestion_time")
        )
        process_batch = split_into_ordered_steps(
            "ingestion_time", self._apply, self._warehouse, self._settings
        )
        run_batches(
            self._metrics.name, events, process_batch, self._warehouse, self._settings
        )

    @property
    def watermark(self) -> int:
        return self._clock.newest - self._delay

    def open_windows(self) -> DataFrame:
        """Compute metrics over accepted events whose windows have not been finalized yet."""
        if self._open_from > _MIN_TIME_MICROS:
            events = read_time_span(
                self._ledger, "event_time", self._open_from, self._clock.newest
            )
        else:
            events = self._ledger.read()
        return self._metrics.compute(events.filter("accepted"))

    @property
    def _clock(self) -> _WatermarkState:
        return _WatermarkState(**self._ledger.mark("clock", {}))

    @property
    def _open_from(self) -> int:
        return self.closed.mark("open_from", _MIN_TIME_MICROS)

    def _apply(self, events: DataFrame, batch: BatchId) -> None:
        if not batch.is_in(self._ledger):
            self._admit(events, batch)
        run_concurrently(
            events.sparkSession,
            [partial(self._set_late_events_aside, batch), self._close_windows],
        )
        batch.figures["late_rows_dropped"] = self._dropped_in(batch)
        batch.figures["watermark_time"] = (
            self.watermark if self._clock.newest > _MIN_TIME_MICROS else None
        )

    def _admit(self, deliveries: DataFrame, batch: BatchId) -> None:
        """Flag each new event as accepted or late, and commit it with the updated watermark state."""
        ingestion_stats, batch_stats = materialize_with_metrics(
            aggregate_by_ingestion_time(deliveries),
            deliveries=zero_if_null(F.sum("deliveries")),
            last_ingestion=_max_time_micros("ingestion_time"),
            newest=_max_time_micros("newest"),
            settled=_max_time_micros("newest_before"),
        )
        events = join_lookup(
            deliveries,
            ingestion_stats.select("ingestion_time", "newest_before"),
            ["ingestion_time"],
            fact_count=batch_stats["deliveries"],
            lookup_count=batch_stats["count"],
        )
        watermark = (
            greatest(unix_micros("newest_before"), self._clock.met_by_event())
            - self._delay
        )
        # A finalized window stays closed even if the watermark delay is increased later.
        is_accepted = _window_end() > greatest(watermark, lit(self._open_from))
        flagged_events = with_window(events).select(
            *deliveries.columns,
            *alias_columns(accepted=is_accepted, event_date=utc_date("event_time")),
        )
        batch_state = _WatermarkState(
            batch_stats["last_ingestion"], batch_stats["newest"], batch_stats["settled"]
        )
        append_once(
            self._ledger,
            flagged_events,
            batch,
            {"clock": asdict(self._clock.followed_by(batch_state))},
        )

    def _dropped_in(self, batch: BatchId) -> int:
        batch_number, dropped_count = self.late.mark("dropped", [None, 0])
        return dropped_count if batch_number == batch.number else 0

    def _set_late_events_aside(self, batch: BatchId) -> None:
        def append_late_events(
            events: DataFrame, commit_metadata: CommitMetadata
        ) -> None:
            late_events = events.filter("not accepted").drop("accepted")
            self.late.append(
                late_events,
                {
                    **commit_metadata,
                    "dropped": [
                        batch.number,
                        self._dropped_in(batch) + late_events.count(),
                    ],
                },
            )

        process_source_changes(self._ledger, self.late, append_late_events)

    def _close_windows(self) -> None:
        cutoff_micros = (
            (self._clock.settled - self._delay) // WINDOW_MICROS * WINDOW_MICROS
        )
        if not self.closed.exists or cutoff_micros > self._open_from:
            finalized_windows = self.open_windows().filter(
                unix_micros("window_start") < cutoff_micros
            )
            self.closed.append(finalized_windows, {"open_from": cutoff_micros})


def _window_end() -> Column:
    return unix_micros("window_start") + WINDOW_MICROS


@job
def watermarked_window_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count activity per window and region, write closed windows once and quarantine late events.

    An event is late if its window ended at or before its watermark. A backlog is processed in
    ingestion-time order, in separately committed steps of `max_records_per_batch` events.
    """
    finalizer = _WindowFinalizer(spark, settings, _ACCEPTED_ACTIVITY_METRICS)
    finalizer.run(data_dir)
    late_events = with_window(finalizer.late.read()).select(
        "window_start", "region", lit(1).alias("dropped_events")
    )
    count_columns = ("accepted_events", "dropped_events", "accepted_users")
    return (
        union_all([finalizer.closed.read(), finalizer.open_windows(), late_events])
        .groupBy("window_start", "region")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in count_columns])
        .withColumn("closed", _window_end() <= finalizer.watermark)
    )


@job
def live_order_metrics_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append each window's final order metrics exactly once, as soon as the watermark passes it.

    This is the counterpart of `gold_order_metrics_5m` for alerts, which must not be revised. Every
    event ends up in a closed window, an open window or the `late_order_events` table.
    The outcome depends only on ingestion order, never on batch size limits.
    """
    finalizer = _WindowFinalizer(spark, settings, _LIVE_ORDER_METRICS)
    finalizer.run(data_dir)
    return finalizer.closed.read().drop("window_date")
