"""Traffic volume over time. Window functions run on per-minute or hourly aggregates, not raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    median,
    octet_length,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.functions.times import DAY, HOUR, MINUTE, floor_time
from eventweir.jobs import job
from eventweir.settings import require_at_least
from eventweir.sources.archives import read_all_events, read_table
from eventweir.sources.topics import TOPIC_RECORDS_TABLE


@job
def ingest_throughput(
    spark: SparkSession, data_dir: str, *, trailing_minutes: int = 15
) -> DataFrame:
    """Count records and bytes per topic and minute, with records per second over a trailing window."""
    require_at_least(1, trailing_minutes=trailing_minutes)
    size_bytes = zero_if_null(octet_length("record_value")).cast("bigint")
    minute_stats = (
        read_table(spark, data_dir, TOPIC_RECORDS_TABLE)
        .groupBy("topic", floor_time("record_time", MINUTE).alias("minute_start"))
        .agg(
            *alias_columns(
                records=count("*"),
                value_bytes=F.sum(size_bytes),
                max_value_bytes=F.max(size_bytes),
            )
        )
    )
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(unix_micros("minute_start"))
        .rangeBetween(-(trailing_minutes - 1) * MINUTE, 0)
    )
    records_per_second = F.sum("records").over(trailing_window) / (
        trailing_minutes * 60
    )
    return minute_stats.withColumn("trailing_per_second", records_per_second)


@job
def traffic_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Detect spikes and drops by comparing each domain's hourly event count to its hour-of-day baseline.

    The score is the deviation from the median in units of median absolute deviation (MAD), which is
    robust to outliers. Gaps are filled with zero counts so that outages are detected.
    """
    events = read_all_events(spark, data_dir, "event_id", "event_time").distinct()
    hour = unix_micros(floor_time("event_time", HOUR))
    active_hours = events.groupBy("domain", hour.alias("busy_hour")).count()
    next_active_hour = lead("busy_hour").over(
        Window.partitionBy("domain").orderBy("busy_hour")
    )
    gap_end = coalesce(next_active_hour - HOUR, "busy_hour")
    hourly_counts = (
        active_hours.withColumn("quiet_until", gap_end)
        .withColumn("hour", explode(sequence("busy_hour", "quiet_until", lit(HOUR))))
        .withColumn(
            "event_count", zero_if_null(when(expr("hour = busy_hour"), col("count")))
        )
    )
    hour_of_day_window = Window.partitionBy("domain", pmod("hour", lit(DAY)))
    deviation = col("event_count") - col("usual_count")
    score = deviation / greatest("spread", lit(1.0))
    anomaly_label = (
        when(score > threshold, "spike")
        .when(score < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn(
            "usual_count", median("event_count").over(hour_of_day_window)
        )
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .select(
            "domain",
            timestamp_micros("hour").alias("hour_start"),
            "event_count",
            "usual_count",
            "spread",
            *alias_columns(score=score, verdict=anomaly_label),
        )
    )
