"""Streaming query execution: checkpoints, triggers, restarts, health metrics and compaction."""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from eventweir.operators.maintenance import compact
from eventweir.settings import Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.scratch import materialize, materialize_with_count, scratch_scope
from eventweir.sources.tables import CommitMetadata, Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import require_same_source
from eventweir.streaming.progress import HealthRecorder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch, or one `step` of it, across restarts. `stream` changes only with a new checkpoint.

    A job can set health table columns in `figures` to override the metrics reported by Spark.
    """

    stream: str
    number: int
    step: int = 0
    figures: dict[str, Any] = field(default_factory=dict, compare=False)

    @property
    def marks(self) -> CommitMetadata:
        return {self.stream: [self.number, self.step]}

    def is_in(self, table: Table) -> bool:
        """Return whether a previous attempt already committed this batch and step to the table."""
        return table.mark(self.stream, []) >= [self.number, self.step]


BatchHandler = Callable[[DataFrame, BatchId], None]


def append_once(
    table: Table, rows: DataFrame, batch: BatchId, marks: CommitMetadata | None = None
) -> None:
    """Append a micro-batch idempotently, skipping the write if a previous attempt committed it.

    A stream restarted from a new checkpoint is rejected because it would duplicate every row.
    """
    require_same_source(table, batch.stream)
    if batch.is_in(table):
        # A stateful stream commits its state only when the batch is evaluated.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, {**batch.marks, **(marks or {})})


def split_into_ordered_steps(
    time_column: str, handler: BatchHandler, warehouse: Warehouse, settings: Settings
) -> BatchHandler:
    """Wrap `handler` to limit the batch size of a stream that must be processed in `time_column` order.

    Pending files are unordered, so such a stream reads them all in one batch. The batch is then
    split into time ranges of about `max_records_per_batch` rows, each committed as a separate
    step. The range boundaries are persisted first so that a retry produces the same steps.
    """

    def process_in_steps(rows: DataFrame, batch: BatchId) -> None:
        rows, row_count = materialize_with_count(rows)
        num_steps = math.ceil(row_count / settings.max_records_per_batch)
        bounds_path = (
            f"checkpoints/steps/{batch.stream.replace(':', '-')}-{batch.number}.json"
        )
        if num_steps > 1 and not warehouse.root.exists(bounds_path):
            quantiles = [step / num_steps for step in range(1, num_steps)]
            (bounds,) = rows.agg(
                percentile_approx(unix_micros(time_column), quantiles, 20 * num_steps)
            ).first()
            warehouse.root.publish_text(bounds_path, json.dumps(sorted(set(bounds))))
        bounds = (
            json.loads(warehouse.root.read_text(bounds_path))
            if warehouse.root.exists(bounds_path)
            else []
        )
        rows = materialize(rows.orderBy(time_column)) if bounds else rows
        for step, (lower, upper) in enumerate(pairwise([None, *bounds, None])):
            step_df = (
                rows
                if lower is None
                else rows.filter(col(time_column) > timestamp_micros(lit(lower)))
            )
            step_df = (
                step_df
                if upper is None
                else step_df.filter(col(time_column) <= timestamp_micros(lit(upper)))
            )
            with scratch_scope():
                handler(step_df, replace(batch, step=step))

    return process_in_steps


def process_new_files(
    name: str,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    warehouse: Warehouse,
    settings: Settings,
    columns: Sequence[str] = ("*",),
) -> None:
    """Run `handler` on the rows added to an input table since the last run with this name, then stop."""
    stream = stream_table(
        warehouse.spark, data_dir, table, settings.max_files_per_batch
    ).select(*columns)
    run_batches(
        name,
        stream,
        handler,
        warehouse,
        replace(settings, keep_running=False),
        tidy=False,
    )


def run_batches(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    settings: Settings,
    output_mode: str = "update",
    *,
    tidy: bool = True,
) -> None:
    """Run `handler` on each micro-batch. It must be idempotent because failed batches are replayed.

    If `tidy` is set, the stream periodically compacts the tables in use and must be their only writer.
    """
    health = HealthRecorder(warehouse, name)

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        stream_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = BatchId(f"{name}:{stream_id}", batch_number)
        with scratch_scope(), _inherit_adaptive_execution(
            warehouse.spark, rows.sparkSession
        ):
            handler(rows, batch)
        if settings.record_health:
            health.own_figures[batch_number] = batch.figures
        if tidy and (batch_number + 1) % settings.compact_every == 0:
            for table in warehouse.tables_in_use:
                if table.date_column:
                    compact(table)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_stream(name, writer, warehouse, settings, health)


@contextmanager
def _inherit_adaptive_execution(
    original: SparkSession, of_stream: SparkSession
) -> Iterator[None]:
    """Temporarily apply the original session's AQE setting. Stateful streams disable AQE, but batch handlers need it."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = of_stream.conf.get(conf_key)
    of_stream.conf.set(conf_key, original.conf.get(conf_key))
    try:
        yield
    finally:
        of_stream.conf.set(conf_key, previous_value)


def run_stream(
    name: str,
    writer: DataStreamWriter,
    warehouse: Warehouse,
    settings: Settings,
    health: HealthRecorder | None = None,
) -> None:
    """Run a stream from its checkpoint until it catches up or, with `keep_running`, until it is stopped."""
    health = health or HealthRecorder(warehouse, name)
    writer = writer.option("checkpointLocation", warehouse.path("checkpoints", name))
    if settings.keep_running:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    failures = 0
    while True:
        query = health.start(writer) if settings.record_health else writer.start()
        try:
            if settings.record_health:
                health.record_to_the_end(query)
            # Poll with a timeout so that the wait can be interrupted.
            while not query.awaitTermination(settings.trigger_seconds):
                pass
            return
        except StreamingQueryException as error:
            failures = 1 if query.lastProgress else failures + 1
            if failures > settings.retries:
                raise
            logger.warning(
                "restarting %s (%d of %d): %s", name, failures, settings.retries, error
            )
        finally:
            query.stop()
        time.sleep(settings.retry_seconds)
