"""Send keyed messages to Kafka, or to partitioned files if no brokers are configured.

A message DataFrame has `topic`, `message_key` and ordering columns. `message_value` is either
already present or added by a `MessageEncoder`, which runs after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from eventweir.operators.timeline import repartition_by_sampled_range
from eventweir.settings import ProducerSettings, Settings
from eventweir.sources.warehouse import Warehouse

SENDS_FOLDER = "topics"

MessageEncoder = Callable[[DataFrame], DataFrame]


def _identity(messages: DataFrame) -> DataFrame:
    return messages


def kafka_sink_options(
    settings: Settings, producer: ProducerSettings
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": settings.kafka_servers,
        "kafka.client.id": producer.client_id,
        "kafka.acks": producer.acks,
        "kafka.linger.ms": str(producer.linger_ms),
        "kafka.batch.size": str(producer.batch_bytes),
        "kafka.compression.type": producer.compression,
    }


def to_kafka(
    messages: DataFrame, order_by: Sequence[str], encode: MessageEncoder = _identity
) -> DataFrame:
    """Prepare rows for Spark's Kafka sink. Kafka preserves order per producer, so each key goes to one task."""
    sorted_messages = messages.repartition("topic", "message_key").sortWithinPartitions(
        *order_by
    )
    return encode(sorted_messages).select(
        "topic",
        col("message_key").cast("binary").alias("key"),
        col("message_value").cast("binary").alias("value"),
    )


def assign_partitions(
    messages: DataFrame,
    order_by: Sequence[str],
    num_partitions: int,
    like: DataFrame,
    encode: MessageEncoder = _identity,
) -> DataFrame:
    """Assign `partition_no` by hashing the message key, and sort the rows for a partitioned write.

    Several tasks may each write a range of the same partition, so reading its files in name order returns
    its messages in order. `like` should be cheap to scan and have a similar distribution of `order_by` values.
    """
    partitioned = messages.withColumn(
        "partition_no", pmod(xxhash64("message_key"), lit(num_partitions))
    )
    return encode(
        repartition_by_sampled_range(partitioned, order_by, like)
    ).sortWithinPartitions("topic", "partition_no", *order_by)


def send_messages(
    send_id: str,
    messages: DataFrame,
    order_by: Sequence[str],
    warehouse: Warehouse,
    settings: Settings,
    producer: ProducerSettings,
    *,
    like: DataFrame | None = None,
    encode: MessageEncoder = _identity,
) -> DataFrame:
    """Send messages, preserving per-key order, and return them.

    Kafka delivery is at-least-once. Files are published atomically to
    `topics/send=<send_id>/topic=<topic>/partition_no=<n>`, and the write is skipped if `send_id` already exists.
    """
    if settings.kafka_servers:
        options = kafka_sink_options(settings, producer)
        to_kafka(messages, order_by, encode).write.format("kafka").options(
            **options
        ).save()
        return encode(messages)
    folder = f"{SENDS_FOLDER}/send={send_id}"
    partitioned = assign_partitions(
        messages,
        order_by,
        producer.partitions,
        messages if like is None else like,
        encode,
    )
    if not warehouse.root.exists(folder):
        with warehouse.root.publishing(folder) as staging_path:
            partitioned.write.partitionBy("topic", "partition_no").parquet(staging_path)
    return (
        warehouse.spark.read.schema(partitioned.schema)
        .parquet(warehouse.path(folder))
        .drop("partition_no")
    )
