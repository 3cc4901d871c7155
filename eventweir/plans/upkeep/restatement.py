"""Restate published daily aggregates to include late-arriving events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
)

from eventweir.domains import ACTIVITY
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import start_of_date, utc_date
from eventweir.jobs import job
from eventweir.operators.events import deduplicate_events
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import BatchId, process_new_files

_GROUP_KEYS = ["event_date", "region"]


def _days_late() -> Column:
    return datediff(utc_date("ingestion_time"), utc_date("event_time"))


def aggregate_daily_activity(deliveries: DataFrame) -> DataFrame:
    """Count `events` and `users` per day and region. The `published_` columns cover on-time events only."""
    events = deduplicate_events(
        deliveries, *_GROUP_KEYS, "user_id", _days_late().alias("days_late")
    )
    user_metrics = events.groupBy(*_GROUP_KEYS, "user_id").agg(
        *alias_columns(
            events=count("*"),
            punctual=count_if(col("days_late") <= 0),
            days_late=F.max("days_late"),
        )
    )
    return user_metrics.groupBy(*_GROUP_KEYS).agg(
        *alias_columns(events=F.sum("events"), users=count("user_id")),
        *alias_columns(
            published_events=F.sum("punctual"),
            published_users=count_if(col("punctual") > 0),
        ),
        F.max("days_late").alias("max_days_late"),
    )


def write_daily_partitions(
    table: Table, deliveries: DataFrame, dates: set[str]
) -> None:
    """Recompute the partitions for `dates` from `deliveries`. Other dates are neither read nor written."""
    if not dates and table.exists:
        return
    date_array = lit(sorted(dates)).cast("array<date>")
    # Filter on the stored column so that predicate pushdown can skip files outside the time range.
    in_time_range = (col("event_time") >= start_of_date(array_min(date_array))) & (
        col("event_time") < start_of_date(date_add(array_max(date_array), 1))
    )
    dated_deliveries = deliveries.withColumn("event_date", utc_date("event_time"))
    affected = dated_deliveries.filter(
        in_time_range & array_contains(date_array, col("event_date"))
    )
    table.replace(table.folders(dates), aggregate_daily_activity(affected))


@job
def gold_late_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish daily activity from on-time events, restate it with late events and report the changes.

    An event is late if its ingestion date is after its event date. Each run writes only the partitions
    affected by new archive files, regardless of their age. The original metrics are stored alongside the
    restated ones, so every run returns the same report for the same archive.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    table = warehouse.table("gold", "gold_daily_activity", "event_date")

    def process_batch(new_deliveries: DataFrame, _: BatchId) -> None:
        by_date = new_deliveries.groupBy(utc_date("event_time").cast("string"))
        has_late_by_date = dict(by_date.agg(F.max(_days_late()) > 0).collect())
        restated_dates = set()
        if table.exists:
            restated_dates = table.dates_of(
                table.read(table.folders(has_late_by_date.keys())).filter(
                    "max_days_late > 0"
                )
            )
        deliveries = read_events(spark, data_dir, ACTIVITY)
        write_daily_partitions(
            table,
            deliveries.filter(_days_late() <= 0),
            has_late_by_date.keys() - restated_dates,
        )
        write_daily_partitions(
            table,
            deliveries,
            restated_dates
            | {date for date, has_late in has_late_by_date.items() if has_late},
        )

    time_columns = ["event_time", "ingestion_time"]
    process_new_files(
        table.name,
        data_dir,
        ACTIVITY.archive,
        process_batch,
        warehouse,
        settings,
        time_columns,
    )
    restated_columns = alias_columns(
        restated_events=col("events"), restated_users=col("users")
    )
    restated_rows = table.read().filter("max_days_late > 0")
    return restated_rows.select(
        *_GROUP_KEYS,
        "published_events",
        "published_users",
        *restated_columns,
        "max_days_late",
    )
