"""Read raw topic records from Kafka, a stored log or dump files into a common schema.

The schema matches the `topic_records` table: topic, partition_no, record_offset, record_time,
record_key and record_value. Reads start at the earliest offsets unless the settings specify
`start_time` or `start_offsets`; a stream with a checkpoint resumes from it instead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader

from eventweir.functions.columns import any_of
from eventweir.functions.times import instant_literal, parse_iso_instant
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import (
    SCHEMAS,
    read_table,
    spread_single_file,
    stream_table,
)

TOPIC_RECORDS_TABLE = "topic_records"
POSITION_COLUMNS = ("topic", "partition_no", "record_offset")
RECORD_COLUMNS = (*POSITION_COLUMNS, "record_time", "record_key", "record_value")

_DUMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def kafka_source_options(
    settings: Settings, topics: Sequence[str], tasks: int
) -> dict[str, str]:
    """Build Kafka source options that read with `tasks` tasks even if the topics have fewer partitions.

    The Kafka source requires `start_offsets` to list every partition; -2 means the earliest offset.
    """
    options = {
        "kafka.bootstrap.servers": settings.kafka_servers,
        "subscribe": ",".join(topics),
        "minPartitions": str(tasks),
    }
    if settings.start_time:
        start_millis = round(
            parse_iso_instant(settings.start_time).timestamp() * 1000, 3
        )
        options["startingTimestamp"] = str(math.ceil(start_millis))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        offsets = {
            topic: topic_offsets
            for topic, topic_offsets in (settings.start_offsets or {}).items()
            if topic in topics
        }
        options["startingOffsets"] = json.dumps(offsets) if offsets else "earliest"
    if settings.consumer_group:
        options["kafka.group.id"] = settings.consumer_group
    return options


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return messages.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_time"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        make_valid_utf8(col("value").cast("string")).alias("record_value"),
    )


def stream_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Read `topics` as a single stream, defaulting to all of the source's topics."""
    if settings.kafka_servers:
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", settings.max_records_per_batch
        )
        return _load_kafka(spark, reader, settings, topics)
    records = stream_table(
        spark, data_dir, TOPIC_RECORDS_TABLE, settings.max_files_per_batch
    )
    return _filter_by_subscription(records, data_dir, settings, topics)


def read_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Read the same records as `stream_records` into a batch DataFrame."""
    if settings.kafka_servers:
        return _load_kafka(spark, spark.read, settings, topics)
    return _filter_by_subscription(
        read_table(spark, data_dir, TOPIC_RECORDS_TABLE), data_dir, settings, topics
    )


def _load_kafka(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    settings: Settings,
    topics: Sequence[str] | None,
) -> DataFrame:
    tasks = spark.sparkContext.defaultParallelism
    options = kafka_source_options(settings, topics or settings.topics, tasks)
    return from_kafka(reader.format("kafka").options(**options).load())


def _filter_by_subscription(
    records: DataFrame, data_dir: str, settings: Settings, topics: Sequence[str] | None
) -> DataFrame:
    """Filter by topic and start position, using only stored columns to allow predicate pushdown."""

    def in_partition(topic: str, partition: int | str) -> Column:
        return (col("topic") == topic) & (col("partition_no") == int(partition))

    offset = col("record_offset")
    filtered = records if topics is None else records.filter(col("topic").isin(*topics))
    if settings.start_time:
        is_at_or_after_start = col("record_time") >= instant_literal(
            settings.start_time
        )
        records_since_start = read_table(
            records.sparkSession, data_dir, TOPIC_RECORDS_TABLE
        ).filter(is_at_or_after_start)
        start_offsets = (
            records_since_start.groupBy("topic", "partition_no")
            .agg(F.min(offset))
            .collect()
        )
        filtered = filtered.filter(
            any_of(
                [
                    in_partition(*topic_partition) & (offset >= start)
                    for *topic_partition, start in start_offsets
                ]
            )
        )
    elif settings.start_offsets:
        start_offsets = [
            (topic, *item)
            for topic, topic_offsets in settings.start_offsets.items()
            for item in topic_offsets.items()
        ]
        filtered = filtered.filter(
            ~any_of(
                [
                    in_partition(*topic_partition) & (offset < start)
                    for *topic_partition, start in start_offsets
                ]
            )
        )
    return spread_single_file(filtered, data_dir, TOPIC_RECORDS_TABLE)


def write_dump(records: DataFrame, path: str) -> None:
    """Write topic records to a new folder as compressed JSON Lines, partitioned by topic."""
    writer = records.select(*RECORD_COLUMNS).write.partitionBy("topic")
    writer.options(compression="snappy", **_DUMP_OPTIONS).json(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_dump`. A malformed line fails the read rather than losing a record."""
    reader = spark.read.schema(SCHEMAS[TOPIC_RECORDS_TABLE]).options(
        mode="FAILFAST", **_DUMP_OPTIONS
    )
    return reader.json(path).select(*RECORD_COLUMNS)
