"""Topic partition health: consumer lag, partition balance, record ordering and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    median,
    min_by,
    octet_length,
    shiftright,
    struct,
    when,
)

from eventweir.functions.columns import alias_columns, zero_if_null, safe_divide
from eventweir.functions.times import seconds_between
from eventweir.jobs import job
from eventweir.operators.ranges import RangeSum, join_asof
from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_max
from eventweir.sources.archives import read_table
from eventweir.sources.topics import TOPIC_RECORDS_TABLE, POSITION_COLUMNS

PARTITION_KEYS = ("topic", "partition_no")

# Minimum share of a topic's records for a key to be reported. At this sketch size the error is below
# 0.1% of the topic, so keys with at least 2% are always reported and keys below 1% never are.
HOT_KEY_SHARE = 0.015
_MAX_TRACKED_KEYS = 4096
_MAX_REPORTED_KEYS = 100

_MIN_OFFSET = -(2**63)
_BLOCKS_PER_POSITION = 32


def _aggregate_offset_ranges(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Pre-aggregate records into offset ranges that do not cross a sampled consumer position.

    Offsets are bucketed into blocks. The few blocks containing a position keep one row per record. Each
    other block is reduced to one row before the shuffle, with the offset and timestamp of its first record.
    """
    boundaries = positions.select(
        *PARTITION_KEYS, explode(array("next_offset", "end_offset")).alias("offset")
    )
    span = F.max("offset").cast("double") - F.min("offset")
    spans = boundaries.groupBy(*PARTITION_KEYS).agg(
        *alias_columns(span=span, ends=count("*"))
    )
    median_gap, boundary_count = spans.agg(
        zero_if_null(median(safe_divide("span", "ends"))), zero_if_null(F.sum("ends"))
    ).first()
    block_bits = int(median_gap / _BLOCKS_PER_POSITION).bit_length()

    boundary_blocks = boundaries.select(
        *PARTITION_KEYS,
        *alias_columns(block=shiftright("offset", block_bits), is_cut=lit(True)),
    )
    bucketed_records = records.select(
        *POSITION_COLUMNS,
        "record_time",
        *alias_columns(
            size=octet_length("record_value"),
            block=shiftright("record_offset", block_bits),
        ),
    )
    offset = col("record_offset")
    return (
        join_lookup(
            bucketed_records,
            boundary_blocks.distinct(),
            [*PARTITION_KEYS, "block"],
            "left",
            lookup_count=boundary_count,
        )
        .groupBy(
            *PARTITION_KEYS, "block", when(col("is_cut"), offset).alias("single_offset")
        )
        .agg(
            *alias_columns(
                first_offset=F.min(offset), first_time=min_by("record_time", offset)
            ),
            *alias_columns(records=count("*"), size=F.sum("size")),
        )
    )


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag in records, bytes and seconds for each sampled consumer group position.

    Offsets have gaps, so lag is computed by counting unconsumed records instead of subtracting offsets.
    """
    positions = read_table(spark, data_dir, "consumer_positions")
    last_offset = col("end_offset") - 1
    samples = join_asof(
        positions,
        _aggregate_offset_ranges(
            read_table(spark, data_dir, TOPIC_RECORDS_TABLE), positions
        ),
        PARTITION_KEYS,
        probe_at=coalesce("next_offset", lit(_MIN_OFFSET)),
        event_at=col("first_offset"),
        ahead=True,
        nearest={"head": struct("first_offset", "first_time")},
        totals={
            "lag_records": RangeSum(col("records"), last_offset),
            "lag_bytes": RangeSum(col("size"), last_offset),
        },
    )
    first_unconsumed_time = when(col("lag_records") > 0, col("head.first_time"))
    return samples.select(
        "group_id",
        *PARTITION_KEYS,
        "sampled_at",
        "lag_records",
        "lag_bytes",
        *alias_columns(
            head_time=first_unconsumed_time,
            lag_seconds=seconds_between(first_unconsumed_time, "sampled_at"),
        ),
    )


@job
def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record and key skew across partitions, and count split keys.

    A `load_ratio` of 1 is the topic average. A split key appears in multiple partitions of a topic,
    so its records have no ordering guarantee.
    """
    key = col("record_key")
    # Pre-aggregate so that even a hot key has at most one row per partition.
    key_counts = (
        read_table(spark, data_dir, TOPIC_RECORDS_TABLE)
        .groupBy(*PARTITION_KEYS, key)
        .count()
    )
    key_counts = key_counts.withColumn(
        "partitions", count("*").over(Window.partitionBy("topic", key))
    )
    keyed_record_count = when(key.isNotNull(), col("count"))
    partition_stats = key_counts.groupBy(*PARTITION_KEYS).agg(
        *alias_columns(
            records=F.sum("count"),
            null_keys=zero_if_null(F.sum(when(key.isNull(), col("count")))),
            distinct_keys=count(key),
            split_keys=count_if(key.isNotNull() & (col("partitions") > 1)),
            top_key=min_by(key, when(key.isNotNull(), struct(-col("count"), key))),
            top_key_records=zero_if_null(F.max(keyed_record_count)),
        )
    )
    load_ratio = col("records") / avg("records").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_KEYS,
        "records",
        load_ratio.alias("load_ratio"),
        "null_keys",
        "distinct_keys",
        "split_keys",
        "top_key",
        "top_key_records",
    )


@job
def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose records are out of timestamp order within a partition.

    Consumers rely on per-key ordering. A record counts towards `overtaken_records` if a newer record
    with the same key has a lower offset.
    """
    group_keys = [*PARTITION_KEYS, "record_key"]
    records = (
        read_table(spark, data_dir, TOPIC_RECORDS_TABLE)
        .filter("record_key is not null")
        .drop("record_value")
    )
    timeline = Timeline.of(records, group_keys, ["record_offset"], like=records)
    lateness_seconds = seconds_between("record_time", "newest_seen")
    agg_exprs = alias_columns(
        records=count("*"),
        overtaken_records=count_if(lateness_seconds > 0),
        first_overtaken_offset=F.min(when(lateness_seconds > 0, col("record_offset"))),
        max_seconds_behind=F.max(lateness_seconds),
    )
    records_with_max_time = timeline.running(
        newest_seen=running_max("record_time")
    ).rows
    return (
        records_with_max_time.groupBy(*group_keys)
        .agg(*agg_exprs)
        .filter("overtaken_records > 0")
    )


@job
def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in a single pass, using a fixed-size top-k sketch per topic."""
    top_keys = expr(
        f"approx_top_k(record_key, {_MAX_REPORTED_KEYS}, {_MAX_TRACKED_KEYS})"
    )
    topic_stats = (
        read_table(spark, data_dir, TOPIC_RECORDS_TABLE)
        .filter("record_key is not null")
        .groupBy("topic")
        .agg(*alias_columns(frequent=top_keys, topic_total=count("*")))
    )
    key_counts = topic_stats.select(
        "topic", inline("frequent").alias("record_key", "approx_records"), "topic_total"
    )
    return key_counts.filter(
        col("approx_records") >= HOT_KEY_SHARE * col("topic_total")
    )
