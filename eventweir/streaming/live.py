"""Streaming jobs that rely only on Spark's state store, without keeping the event history in state.

They trade exactness for smaller state, by approximating or by dropping records behind the watermark.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    lit,
    octet_length,
    window,
)

from eventweir.domains import ACTIVITY
from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.functions.sketches import distinct_sketch
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.folds import AggregationSpec, read_current_rows, aggregate_each
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import stream_table
from eventweir.sources.topics import POSITION_COLUMNS, stream_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.gold import WINDOW_MICROS, with_window_date
from eventweir.streaming.progress import read_stream_progress
from eventweir.streaming.runner import BatchId, append_once, run_batches


def _tumbling_window(time_column: str) -> Column:
    return window(time_column, f"{WINDOW_MICROS} microseconds")


def _flatten_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the leading `window` struct with start and end columns, and add `window_date`."""
    bounds = alias_columns(
        window_start=col("window.start"), window_end=col("window.end")
    )
    return with_window_date(df.select(*bounds, *df.columns[1:]))


@job
def active_users_approx_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate daily active users per region from the activity stream.

    The state is one HyperLogLog sketch per group, so duplicates and late events do not distort the estimate.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    table = warehouse.table("gold", "gold_daily_active_users_approx", "event_date")
    estimates = (
        stream_table(spark, data_dir, ACTIVITY.archive, settings.max_files_per_batch)
        .groupBy(utc_date("event_time").alias("event_date"), "region")
        .agg(
            hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
            *alias_columns(
                first_time=F.min("event_time"), last_time=F.max("event_time")
            ),
        )
    )

    merge_spec = AggregationSpec(
        ["event_date", "region"],
        aggregate_each("max_by({}, batch_no)", *estimates.columns[2:], "batch_no"),
    )

    def append_batch(updates: DataFrame, batch: BatchId) -> None:
        append_once(
            table,
            updates.withColumn("batch_no", lit(batch.number).cast("bigint")),
            batch,
            merge_spec.marks,
        )

    run_batches(table.name, estimates, append_batch, warehouse, settings)
    return read_current_rows(table).drop("batch_no")


@job
def stream_health_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report input rate, batch duration, state size and dropped late rows per stream and batch.

    Runs a lightweight watermarked stream that counts records per topic and window; each record
    is either counted or reported as dropped. The report has one row per batch and also includes
    every other stream in the warehouse that was run with `record_health`.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    table = warehouse.table("gold", "gold_topic_volume_5m", "window_date")
    records = (
        stream_records(spark, data_dir, settings)
        .select(
            *POSITION_COLUMNS,
            "record_time",
            zero_if_null(octet_length("record_value")).alias("size"),
        )
        .withWatermark("record_time", settings.watermark_delay)
        # Drop late records here so they are counted individually. The aggregation would count dropped groups.
        .dropDuplicatesWithinWatermark(list(POSITION_COLUMNS))
    )
    measures = alias_columns(records=count("*"), value_bytes=F.sum("size"))
    volume = _flatten_window_bounds(
        records.groupBy(_tumbling_window("record_time"), "topic").agg(*measures)
    )
    health_settings = replace(settings, record_health=True)
    run_batches(
        table.name,
        volume,
        partial(append_once, table),
        warehouse,
        health_settings,
        output_mode="append",
    )
    return read_stream_progress(warehouse)
