"""Streaming state for deduplication and event id history, so that batches need not scan stored data.

A duplicate can arrive arbitrarily late, so this state must not be bounded by a watermark. It uses a
streaming aggregation in update mode: duplicates are combined before the shuffle, and the state store
looks up only the batch's keys. Use the RocksDB store, as `build_session` does, to keep state on disk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    isnull,
    json_tuple,
    lit,
    struct,
    when,
    xxhash64,
)

from eventweir.functions.columns import alias_columns
from eventweir.operators.frames import union_all
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import cached
from eventweir.streaming.runner import BatchId
from eventweir.validation.intake import SEND_ORDER

FACT, EVENT = "fact", "event"
PRIOR_DELIVERIES = "earlier"

_PRIOR_DELIVERIES_TYPE = (
    "struct<first_time: timestamp, last_time: timestamp, redelivered: boolean>"
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    distinct_rows = (
        _with_batch_timestamp(stream)
        .groupBy(*stream.columns)
        .agg(_is_new_in_batch().alias("_is_new"))
    )
    return distinct_rows.filter("_is_new").drop("_is_new")


def explode_facts(events: DataFrame, **fact_columns: Sequence[str]) -> DataFrame:
    """Explode each event into a full row with `FACT` set to `EVENT`, plus one row per entry in `fact_columns`.

    Each extra row populates only that fact's columns. Counting the first occurrences of a fact, such
    as a user in a window, gives an exact distinct count that is additive across batches.
    """

    def build_fact(name: str, columns: Sequence[str]) -> Column:
        values = [
            when(lit(column in columns), col(column)).alias(column)
            for column in events.columns
        ]
        return struct(lit(name).alias(FACT), *values)

    return events.select(
        inline(
            array(
                *[
                    build_fact(*item)
                    for item in {EVENT: events.columns, **fact_columns}.items()
                ]
            )
        )
    )


def with_event_id_history(records: DataFrame, rows: DataFrame) -> DataFrame:
    """Union `rows`, a stream derived from `records`, with history rows for event ids also seen in earlier batches.

    Use `recalled` to separate the two in each batch. Event ids are tracked for valid and invalid
    records alike, so the state stays correct when a contract changes.
    """
    parsed = records.select(
        "*", json_tuple("record_value", "event_id", "event_time").alias("_id", "_time")
    )
    event_time = col("_time").try_cast("timestamp")
    digest = xxhash64("record_value").alias("digest")
    earliest = F.min(struct(struct(*SEND_ORDER).alias("sent"), digest))
    summary = struct(
        "_id",
        *alias_columns(
            first_time=F.min(event_time), last_time=F.max(event_time), least=earliest
        ),
    )
    history = (
        _with_batch_timestamp(parsed.filter("_id is not null"))
        .groupBy("topic", "_id")
        .agg(*alias_columns(_note=summary, _is_new=_is_new_in_batch()))
    )
    return union_all([rows, history.filter("not _is_new").select("topic", "_note")])


@contextmanager
def recalled(mixed: DataFrame, batch: BatchId) -> Iterator[DataFrame]:
    """Cache a batch from `with_event_id_history` and yield its data rows with a `PRIOR_DELIVERIES` column.

    The column is null if no earlier batch contained the record's event id. Otherwise it holds the range
    of event times reported for that id and a `redelivered` flag for whether the same payload was sent before.
    """
    with cached(mixed):
        row_count, history_count = mixed.agg(
            count_if(isnull("_note")), count("_note")
        ).first()
        batch.figures["input_rows"] = row_count
        rows, prior_deliveries = mixed.filter("_note is null").drop("_note"), lit(None)
        if history_count:
            history = mixed.filter("_note is not null").select(
                "topic", "_note._id", "_note"
            )
            parsed = rows.select(
                "*", json_tuple("record_value", "event_id").alias("_id")
            )
            rows = join_lookup(
                parsed, history, ["topic", "_id"], "left", fact_count=row_count
            )
            earliest = col("_note.least")
            redelivered = (earliest["sent"] < struct(*SEND_ORDER)) & (
                earliest["digest"] == xxhash64("record_value")
            )
            prior_deliveries = when(
                earliest.isNotNull(),
                struct("_note.first_time", "_note.last_time", redelivered),
            )
        yield rows.withColumn(
            PRIOR_DELIVERIES, prior_deliveries.cast(_PRIOR_DELIVERIES_TYPE)
        ).drop("_id", "_note")


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add `_batch`. In a stream, `current_timestamp` is the batch timestamp and is stable across retries."""
    return stream.withColumn("_batch", current_timestamp())


def _is_new_in_batch() -> Column:
    return F.min("_batch") == F.max("_batch")
