"""Metrics for late and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from eventweir.functions.columns import alias_columns, zero_if_null, safe_divide
from eventweir.functions.times import (
    SECOND,
    micros_between,
    seconds_between,
    shift_time,
    utc_date,
)
from eventweir.jobs import job
from eventweir.operators.arrival import aggregate_by_ingestion_time
from eventweir.operators.events import EVENT_ORDER
from eventweir.operators.quantiles import describe_distribution
from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_max
from eventweir.settings import ALL_DATES, DEFAULT_SETTINGS, DateRange, require_at_least
from eventweir.sources.archives import filter_by_date_range, read_all_events, read_table
from eventweir.sources.scratch import materialize_with_metrics
from eventweir.sources.topics import TOPIC_RECORDS_TABLE, POSITION_COLUMNS

CANDIDATE_DELAY_SECONDS = (0, 5, 30, 60, 300, 3600)


@job
def late_events(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_seconds: int = DEFAULT_SETTINGS.watermark_seconds,
) -> DataFrame:
    """Return events that arrived behind the global watermark, with their lateness in seconds.

    An event's watermark is the maximum event time ingested before it across all domains, minus the delay.
    """
    require_at_least(0, delay_seconds=delay_seconds)
    events = read_all_events(
        spark, data_dir, "event_id", "event_time", "ingestion_time"
    )
    watermark = shift_time("newest_before", -delay_seconds * SECOND)
    ingestion_stats, metrics = materialize_with_metrics(
        aggregate_by_ingestion_time(events).withColumn("watermark_time", watermark),
        deliveries=zero_if_null(F.sum("deliveries")),
        with_late_events=count_if(col("oldest") < col("watermark_time")),
    )
    watermarks = ingestion_stats.filter("oldest < watermark_time").select(
        "ingestion_time", "watermark_time"
    )
    row_counts = {
        "fact_count": metrics["deliveries"],
        "lookup_count": metrics["with_late_events"],
    }
    return (
        join_lookup(events, watermarks, ["ingestion_time"], **row_counts)
        .filter("event_time < watermark_time")
        .select(*events.columns, "watermark_time")
        .distinct()
        .withColumn("seconds_behind", seconds_between("event_time", "watermark_time"))
    )


@job
def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per topic that each candidate watermark delay would treat as late.

    Lateness is how far a record's timestamp lags the maximum timestamp seen so far in its partition.
    """
    records = read_table(spark, data_dir, TOPIC_RECORDS_TABLE).select(
        *POSITION_COLUMNS, "record_time"
    )
    timeline = Timeline.of(
        records, ["topic", "partition_no"], ["record_offset"], like=records
    )
    lateness = micros_between("record_time", "newest_seen")
    candidates = [
        struct(
            *alias_columns(
                delay_seconds=lit(delay),
                late_records=count_if(lateness > delay * SECOND),
            )
        )
        for delay in CANDIDATE_DELAY_SECONDS
    ]
    topic_stats = (
        timeline.running(newest_seen=running_max("record_time"))
        .rows.groupBy("topic")
        .agg(
            *alias_columns(records=count("*"), candidates=array(*candidates)),
            (F.max(lateness) / SECOND).alias("max_disorder_seconds"),
        )
    )
    return topic_stats.select("*", inline("candidates")).select(
        "topic",
        "delay_seconds",
        "records",
        "late_records",
        safe_divide("late_records", "records").alias("late_share"),
        "max_disorder_seconds",
    )


@job
def ingest_lag(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    *,
    slow_seconds: int = 5,
) -> DataFrame:
    """Summarise event-to-ingestion lag in seconds by domain, source system and ingestion date.

    Percentiles are exact. Negative lags caused by producer clock skew are preserved.
    """
    events = filter_by_date_range(
        read_all_events(spark, data_dir, *EVENT_ORDER, "source_system"),
        "ingestion_time",
        dates,
    )
    lags = events.distinct().withColumns(
        {
            "ingestion_date": utc_date("ingestion_time"),
            "lag": micros_between("event_time", "ingestion_time"),
        }
    )
    group_keys = ["domain", "source_system", "ingestion_date"]
    count_conditions = {
        "early_events": col("lag") < 0,
        "slow_events": col("lag") > slow_seconds * SECOND,
    }
    stat_cols = ("min", "mean", "p50", "p95", "p99", "max")
    return describe_distribution(
        lags, group_keys, "lag", [50, 95, 99], count_conditions
    ).select(
        *group_keys,
        col("rows").alias("event_count"),
        *count_conditions,
        *[(col(name) / SECOND).alias(f"{name}_lag") for name in stat_cols],
    )
