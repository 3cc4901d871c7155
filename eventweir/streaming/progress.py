"""Persist Spark's streaming progress reports: one row per batch, one table per stream."""

from __future__ import annotations

import datetime
import queue
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryTerminatedEvent,
    StateOperatorProgress,
    StreamingQueryProgress,
)

from eventweir.functions.times import utc_date
from eventweir.operators.frames import create_small_dataframe, union_all
from eventweir.operators.maintenance import compact
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse

NAMESPACE = "health"
# Observed metric for a stream's own row count, used when it reads more rows than it subscribes to.
INTAKE = "intake"
_COMPACTION_INTERVAL = 100
_TIMEOUT_SECONDS = 60
_SCHEMA = """
    stream string, run_id string, batch_no bigint, started_at timestamp, input_rows bigint,
    input_rows_per_second double, processed_rows_per_second double, batch_ms bigint,
    state_rows bigint, state_bytes bigint, late_rows_dropped bigint, watermark_time timestamp"""


class HealthRecorder(StreamingQueryListener):
    """Listener that stores a stream's progress report as each batch completes.

    Spark counts a row every time a plan scans it and is unaware of job-managed watermarks.
    `own_figures` therefore holds the metric overrides reported by the job, keyed by batch number.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str) -> None:
        self.own_figures: dict[int, dict[str, Any]] = {}
        self._warehouse = warehouse
        self._stream = stream_name
        self._heard: queue.Queue[StreamingQueryProgress | QueryTerminatedEvent] = (
            queue.Queue()
        )

    def onQueryStarted(self, event: object) -> None:
        """Ignore query start events; only batches are recorded."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._heard.put(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._heard.put(event)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Register the listener and then start the query, so that the first batch is not missed."""
        self._warehouse.spark.streams.addListener(self)
        try:
            return writer.start()
        except BaseException:
            self._warehouse.spark.streams.removeListener(self)
            raise

    def record_to_the_end(self, query: StreamingQuery) -> None:
        """Block until the query terminates and all its progress reports are stored. Raise if one is missing."""
        # Open the table directly, because tables opened via the warehouse are compacted by the batch thread.
        table = Table(
            self._warehouse.spark,
            self._warehouse.path(NAMESPACE, self._stream),
            "batch_date",
        )
        batch_ids: list[int] = []
        try:
            for reports in self._finished_batches(query):
                batch_ids = batch_ids[-1:] + [report.batchId for report in reports]
                progress_df = create_small_dataframe(
                    self._warehouse.spark, map(self._figures, reports), _SCHEMA
                )
                table.append(
                    progress_df.withColumn("batch_date", utc_date("started_at"))
                )
                if batch_ids != list(range(batch_ids[0], batch_ids[-1] + 1)):
                    raise RuntimeError(
                        f"{self._stream}: reports are missing between those of the batches {batch_ids}"
                    )
                if table.current.number % _COMPACTION_INTERVAL == 0:
                    compact(table)
        finally:
            self._warehouse.spark.streams.removeListener(self)

    def _finished_batches(
        self, query: StreamingQuery
    ) -> Iterator[list[StreamingQueryProgress]]:
        terminated = False
        while not terminated:
            was_active = query.isActive
            try:
                events = [
                    self._heard.get(timeout=_TIMEOUT_SECONDS)
                    for _ in range(max(self._heard.qsize(), 1))
                ]
            except queue.Empty:
                if was_active:
                    continue
                raise RuntimeError(
                    f"{self._stream}: the last reports never came"
                ) from None
            run_events = [event for event in events if str(event.runId) == query.runId]
            reports = [
                event
                for event in run_events
                if isinstance(event, StreamingQueryProgress)
            ]
            terminated = len(reports) < len(run_events)
            if batch_reports := [
                report for report in reports if "addBatch" in report.durationMs
            ]:
                yield batch_reports

    def _figures(self, report: StreamingQueryProgress) -> tuple:
        overrides = self.own_figures.pop(report.batchId, {})
        watermark = report.eventTime.get("watermark")
        input_rows = overrides.get(
            "input_rows", report.observedMetrics.get(INTAKE, [report.numInputRows])[0]
        )
        rate_correction = input_rows / (report.numInputRows or 1)
        return (
            self._stream,
            str(report.runId),
            report.batchId,
            datetime.datetime.fromisoformat(report.timestamp),
            input_rows,
            report.inputRowsPerSecond * rate_correction,
            report.processedRowsPerSecond * rate_correction,
            report.batchDuration,
            sum(state.numRowsTotal for state in report.stateOperators),
            sum(map(_state_bytes, report.stateOperators)),
            overrides.get(
                "late_rows_dropped",
                sum(state.numRowsDroppedByWatermark for state in report.stateOperators),
            ),
            overrides.get(
                "watermark_time",
                watermark and datetime.datetime.fromisoformat(watermark),
            ),
        )


def _state_bytes(state: StateOperatorProgress) -> int:
    return state.memoryUsedBytes + state.customMetrics.get("rocksdbSstFileSize", 0)


def read_stream_progress(warehouse: Warehouse) -> DataFrame:
    """Return per-batch progress for every stream that has recorded health metrics in the warehouse."""
    tables = warehouse.stored_tables(NAMESPACE).values()
    empty_df = create_small_dataframe(warehouse.spark, [], _SCHEMA)
    return union_all([empty_df, *[table.read().drop("batch_date") for table in tables]])
