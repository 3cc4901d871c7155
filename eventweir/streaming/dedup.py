"""A single deduplicated event stream across all domains."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventweir.domains import DOMAINS
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.memory import deduplicate_stream
from eventweir.streaming.runner import append_once, run_batches

_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "ingestion_time",
    "partition_key",
    "trace_id",
)


@job
def dedup_events_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate at-least-once deliveries from all domains into a table with one row per event.

    Deduplication state never expires, so duplicates are detected after any delay and a first
    delivery is never dropped for being late.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    events_table = warehouse.table("silver", "silver_events", "event_date")
    deliveries = union_all(
        stream_table(
            spark, data_dir, domain.archive, settings.max_files_per_batch
        ).select(lit(domain.name).alias("domain"), *_COLUMNS)
        for domain in DOMAINS
    )
    new_events = deduplicate_stream(deliveries).withColumn(
        "event_date", utc_date("event_time")
    )
    run_batches(
        events_table.name,
        new_events,
        partial(append_once, events_table),
        warehouse,
        settings,
    )
    return events_table.read().drop("event_date")
