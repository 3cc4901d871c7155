"""Retention and compaction for the date-partitioned delivery tables."""

from __future__ import annotations

import datetime
import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    lit,
    pmod,
    unix_micros,
)

from eventweir.domains import ACTIVITY, DOMAINS, Domain
from eventweir.functions.columns import nested_literal, alias_columns
from eventweir.functions.times import DAY, utc_date
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.operators.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    expire_partitions,
    count_files_per_date,
)
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings, require_at_least
from eventweir.sources.archives import read_all_events
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import BatchId, append_once, process_new_files


def stored_deliveries(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
    domain: Domain,
    appends: int = 1,
) -> Table:
    """Ingest new archive files and return the domain's delivery table, including duplicates.

    Each of the `appends` writes covers one time-of-day window of ingestion time, simulating a stream
    that flushes that often. An interrupted load resumes from the window where it stopped.
    """
    table = warehouse.table("deliveries", domain.archive, "event_date")
    time_of_day = pmod(unix_micros("ingestion_time"), lit(DAY))

    def load_batch(deliveries: DataFrame, batch: BatchId) -> None:
        dated_deliveries = deliveries.withColumn("event_date", utc_date("event_time"))
        last_batch_number, loaded_until = table.mark(batch.stream, [None, 0])
        for start in range(
            loaded_until if last_batch_number == batch.number else 0,
            DAY,
            window_micros := math.ceil(DAY / appends),
        ):
            window_deliveries = dated_deliveries.filter(
                time_of_day.between(start, start + window_micros - 1)
            )
            append_once(
                table, window_deliveries, replace(batch, step=start + window_micros)
            )

    process_new_files(
        f"deliveries_{table.name}",
        data_dir,
        domain.archive,
        load_batch,
        warehouse,
        settings,
    )
    return table


@job
def retention_expiry(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    retention_days: int = 7,
) -> DataFrame:
    """Drop partitions past the retention period and report row counts per date before and after.

    Age is measured from the latest ingestion date across all domains, not from the wall clock, so an
    ingestion outage does not empty the tables. The archives are not modified.
    """
    require_at_least(1, retention_days=retention_days)
    warehouse = Warehouse(spark, settings.warehouse)
    ingestion_times = read_all_events(spark, data_dir, "ingestion_time")
    (as_of_date,) = ingestion_times.agg(utc_date(F.max("ingestion_time"))).first()
    # Load the tables after computing as_of_date so they contain all the data it was derived from.
    tables = run_concurrently(
        spark,
        [partial(stored_deliveries, warehouse, data_dir, settings, d) for d in DOMAINS],
    )

    def read_snapshots(is_after: bool) -> list[DataFrame]:
        return [
            table.read().select(
                "event_date", *alias_columns(domain=lit(d.name), is_after=lit(is_after))
            )
            for d, table in zip(DOMAINS, tables)
        ]

    snapshots_before = read_snapshots(is_after=False)
    if as_of_date:
        for table in tables:
            expire_partitions(table, as_of_date - datetime.timedelta(retention_days))
    age = datediff(lit(as_of_date).cast("date"), "event_date")
    return (
        union_all([*snapshots_before, *read_snapshots(is_after=True)])
        .groupBy(
            "domain",
            "event_date",
            *alias_columns(age_days=age, expired=age >= retention_days),
        )
        .agg(
            *alias_columns(
                rows_before=count_if(~col("is_after")), rows_after=count_if("is_after")
            )
        )
    )


@job
def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    target_file_bytes: int = TARGET_FILE_BYTES,
    appends: int = 3,
) -> DataFrame:
    """Compact small files in the activity delivery table and report statistics per date.

    The new files replace the old ones atomically, so an interrupted compaction changes nothing.
    """
    require_at_least(1, appends=appends, target_file_bytes=target_file_bytes)
    table = stored_deliveries(
        Warehouse(spark, settings.warehouse), data_dir, settings, ACTIVITY, appends
    )

    def get_file_count() -> Column:
        counts = nested_literal(count_files_per_date(table), "map<string, bigint>")
        return element_at(counts, col("event_date").cast("string"))

    files_before = get_file_count()
    compact(table, target_file_bytes)
    metrics = alias_columns(
        row_count=count("*"),
        distinct_events=count_distinct("event_id"),
        distinct_keys=count_distinct("partition_key"),
        first_time=F.min("event_time"),
        last_time=F.max("event_time"),
    )
    daily_stats = table.read().groupBy("event_date").agg(*metrics)
    return daily_stats.withColumns(
        {"files_before": files_before, "files_after": get_file_count()}
    )
