"""Batch and streaming readers for the input tables in a data directory, using explicit schemas.

Table `name` is stored at `<data_dir>/<name>.parquet`, as a single file or a directory of files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, lit

from eventweir.domains import DOMAINS, Domain, to_schema_ddl
from eventweir.functions.columns import ColumnOrName
from eventweir.functions.times import start_of_date
from eventweir.operators.frames import union_all
from eventweir.settings import ALL_DATES, DateRange
from eventweir.sources.files import Folder
from eventweir.sources.warehouse import Warehouse

MAX_CATALOG_BYTES = 16 * 1024 * 1024
# Struct column holding the original values of the fields that a silver table drops or corrects.
AS_SENT = "as_sent"
# Spark's hidden metadata column with each row's source file path.
FILE_PATH = "_metadata.file_path"

SCHEMAS = {
    **{domain.archive: to_schema_ddl(domain.layout) for domain in DOMAINS},
    "topic_records": """
        topic string, partition_no bigint, record_offset bigint, record_time timestamp,
        record_key string, record_value string""",
    "outbox_drafts": """
        draft_id bigint, event_type string, partition_key string, event_time timestamp,
        trace_id string, queued_at timestamp, body string""",
    "consumer_positions": """
        group_id string, topic string, partition_no bigint, sampled_at timestamp,
        next_offset bigint, end_offset bigint""",
    "contract_fields": """
        topic string, field_path string, json_types array<string>, is_required boolean,
        const_value string, enum_values array<string>, regex_pattern string, min_length int,
        max_length int, min_value double, max_value double, text_format string""",
    "metric_catalog": """
        metric_name string, metric_type string, metric_unit string, warning_at double,
        critical_at double, usual_min double, usual_max double""",
    "platform_catalog": """
        platform string, device_types array<string>,
        os_releases array<struct<os_name: string, os_version: string>>,
        models array<struct<manufacturer: string, model: string>>,
        network_types array<string>, network_optional boolean""",
}


@dataclass(frozen=True)
class StoredSilver:
    """Pass as `data_dir` to any report or model to read events from a warehouse's silver tables.

    All other inputs, such as the catalogs, are still read from the data directory.
    """

    data_dir: str
    warehouse: str

    def __str__(self) -> str:
        return self.data_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: DataFrame
) -> DataFrame:
    """Read a subset of a table's files. `paths` must hold the `FILE_PATH` of every row in those files.

    This read supports column pruning, whereas a streaming micro-batch always reads all columns.
    One row per file is collected to the driver.
    """
    row_counts = dict(paths.groupBy(*paths.columns).count().collect())
    df = read_table(spark, data_dir, name).filter(col(FILE_PATH).isin(list(row_counts)))
    if df.count() != sum(row_counts.values()):
        raise RuntimeError(
            f"files of {data_dir}/{name}.parquet were changed while they were read"
        )
    return df


def read_events(
    spark: SparkSession,
    data_dir: str | StoredSilver,
    domain: Domain,
    dates: DateRange = ALL_DATES,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read a domain's events, pushing the `dates` filter down to the scan. Archives may contain duplicates.

    Set `spread` to repartition a single-file archive across cores before per-row JSON parsing or serialization.
    """
    if isinstance(data_dir, StoredSilver):
        table = Warehouse(spark, data_dir.warehouse).table("silver", domain.silver)
        silver_events = filter_by_date_range(table.read(), "event_date", dates)
        original_fields = (
            silver_events.schema[AS_SENT].dataType.names
            if AS_SENT in silver_events.columns
            else []
        )
        return silver_events.select(
            *[
                f"{AS_SENT}.{name}" if name in original_fields else name
                for name in domain.layout
            ]
        )
    events = filter_by_date_range(
        read_table(spark, data_dir, domain.archive), "event_time", dates
    )
    return spread_single_file(events, data_dir, domain.archive) if spread else events


def read_all_events(
    spark: SparkSession,
    data_dir: str | StoredSilver,
    *columns: ColumnOrName,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Union the given columns of all four domains' events, with a leading `domain` column for the source."""
    return union_all(
        read_events(spark, data_dir, domain, dates).select(
            lit(domain.name).alias("domain"), *columns
        )
        for domain in DOMAINS
    )


def filter_by_date_range(
    df: DataFrame, column_name: str, dates: DateRange
) -> DataFrame:
    """Filter rows to a date range on a date or timestamp column, without casting the column."""

    def build_bound(date: str, offset_days: int) -> Column:
        day = date_add(lit(date).cast("date"), offset_days)
        return day if dict(df.dtypes)[column_name] == "date" else start_of_date(day)

    df = (
        df.filter(col(column_name) >= build_bound(dates.first_date, 0))
        if dates.first_date
        else df
    )
    return (
        df.filter(col(column_name) < build_bound(dates.last_date, 1))
        if dates.last_date
        else df
    )


def read_catalog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if it is small on disk."""
    catalog = read_table(spark, data_dir, name)
    _, size_bytes = Folder(spark, data_dir).usage(f"{name}.parquet")
    return broadcast(catalog) if size_bytes <= MAX_CATALOG_BYTES else catalog


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None
) -> DataFrame:
    """Stream a table's files, oldest first, with at most `max_files` per micro-batch."""
    # By default, Spark skips newly discovered files whose modification time is over a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source accepts a single file only through a glob, so build one that matches the exact path.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{name}[.]parquet")


def spread_single_file(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a single-file table across all cores before expensive per-row processing.

    Each row group is read by one task. A table with many files or row groups is not shuffled.
    """
    folder = Folder(df.sparkSession, data_dir)
    file_name = f"{name}.parquet"
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if folder.is_file(file_name) and folder.row_groups(file_name) < num_cores
        else df
    )
