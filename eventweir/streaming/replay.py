"""Replay topics from a timestamp or from each consumer group's offsets at that timestamp."""

from __future__ import annotations

import datetime
import hashlib
import json
from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.functions.times import HOUR, instant_literal
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Offsets, Settings
from eventweir.sources.archives import read_table
from eventweir.sources.topics import read_records, stream_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import run_stream

# Kafka's sentinel for the earliest offset. It is also lower than any offset in a stored log.
_EARLIEST_OFFSET = -2


def get_group_offsets(positions: DataFrame, as_of: str) -> dict[str, Offsets]:
    """Return the offsets each consumer group would have resumed from at the `as_of` timestamp.

    Collects one row per group and partition to the driver.
    """
    sample = when(
        col("sampled_at") <= instant_literal(as_of), struct("sampled_at", "next_offset")
    )
    latest_positions = positions.groupBy("group_id", "topic", "partition_no").agg(
        F.max(sample)["next_offset"]
    )
    offsets: dict = defaultdict(lambda: defaultdict(dict))
    for group, topic, partition, offset in latest_positions.collect():
        offsets[group][topic][str(partition)] = (
            _EARLIEST_OFFSET if offset is None else offset
        )
    return offsets


def _get_lookback_timestamp(records: DataFrame, hours: int) -> str:
    (latest_micros,) = records.agg(
        zero_if_null(unix_micros(F.max("record_time")))
    ).first()
    return str(
        datetime.datetime(1970, 1, 1)
        + datetime.timedelta(microseconds=latest_micros - hours * HOUR)
    )


def _replay(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    kind: str,
    group: str,
    settings: Settings,
) -> DataFrame:
    stream_name = (
        f"replay-{name}-{kind}-{hashlib.sha256(group.encode()).hexdigest()[:16]}"
    )
    path = warehouse.path("replays", stream_name)
    records = stream_records(warehouse.spark, data_dir, settings, settings.topics)
    run_stream(
        stream_name,
        records.writeStream.format("parquet").option("path", path),
        warehouse,
        settings,
    )
    replayed_records = warehouse.spark.read.schema(records.schema).parquet(path)
    return replayed_records.select(
        *alias_columns(start_kind=lit(kind), group_id=lit(group)), "*"
    )


@job
def topic_replay_from_point(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    name: str = "last_day",
    hours_back: int = 24,
) -> DataFrame:
    """Replay the four topics to the end, from a timestamp and from each consumer group's offsets at that time.

    The timestamp is `start_time` if set, otherwise `hours_back` hours before the latest record. Each partition
    is replayed from its starting offset, including any records with earlier timestamps. Each replay has
    its own output and checkpoint. Starting positions are saved under `name`, so a rerun resumes the same
    replays even if the log has grown; use a different name to start new ones.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    positions_path = f"replays/{name}.json"
    if not warehouse.root.exists(positions_path):
        start_time = settings.start_time or _get_lookback_timestamp(
            read_records(spark, data_dir, settings), hours_back
        )
        group_offsets = get_group_offsets(
            read_table(spark, data_dir, "consumer_positions"), start_time
        )
        warehouse.root.publish_text(
            positions_path, json.dumps({"time": start_time, "groups": group_offsets})
        )

    start_positions = json.loads(warehouse.root.read_text(positions_path))
    replay_settings = replace(
        settings, keep_running=False, start_time="", start_offsets=None
    )
    replay = partial(_replay, warehouse, data_dir, name)
    tasks = [
        partial(
            replay,
            "time",
            "",
            replace(replay_settings, start_time=start_positions["time"]),
        )
    ]
    for group, offsets in start_positions["groups"].items():
        tasks.append(
            partial(
                replay,
                "offsets",
                group,
                replace(replay_settings, start_offsets=offsets),
            )
        )
    return union_all(run_concurrently(spark, tasks))
