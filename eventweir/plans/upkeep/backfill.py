"""Backfill the event history from topic dump files."""

from __future__ import annotations

import math
import operator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from eventweir.domains import DOMAINS, Domain
from eventweir.functions.columns import alias_columns
from eventweir.functions.times import instant_literal, utc_date
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.operators.merge import insert_new, upsert_winners
from eventweir.session import run_concurrently, get_parallelism
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.scratch import materialize_with_count, scratch_folder
from eventweir.sources.tables import Table
from eventweir.sources.topics import read_dump, read_records, write_dump
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import BatchId, process_new_files
from eventweir.validation.contracts import load_contracts
from eventweir.validation.intake import OTHER_TOPICS, SEND_ORDER, quarantine, take_in
from eventweir.validation.records import Validator

_TASKS_PER_DATE_BUCKET = 8


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add `event_date`. The same shuffle partitions the rows for writing."""
    num_buckets = math.ceil(
        get_parallelism(deliveries.sparkSession) / _TASKS_PER_DATE_BUCKET
    )
    partition_columns = {
        "event_date": utc_date("event_time"),
        "bucket": pmod(xxhash64("event_id"), lit(num_buckets)),
    }
    return (
        deliveries.withColumns(partition_columns)
        .repartition(*partition_columns)
        .distinct()
        .drop("bucket")
    )


def _ingest_archive(
    warehouse: Warehouse, data_dir: str, settings: Settings, domain: Domain
) -> Table:
    """Ingest new archive files and return the domain's history table. Archived events replace replayed ones."""
    table = warehouse.table("history", domain.archive, "event_date")

    def load_batch(deliveries: DataFrame, _: BatchId) -> None:
        events = deduplicate_deliveries(deliveries).withColumn("replayed", lit(False))
        if table.folders():
            upsert_winners(table, events, ["event_id"], ["replayed"], operator.lt)
        else:
            table.append(events, arranged=True)

    process_new_files(
        f"history_{table.name}",
        data_dir,
        domain.archive,
        load_batch,
        warehouse,
        settings,
    )
    return table


def _replay_missing_events(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
    domain: Domain,
    records: DataFrame,
    validator: Validator,
) -> DataFrame:
    """Insert a domain's missing events and return the date of each existing, incoming and final row."""
    table = _ingest_archive(warehouse, data_dir, settings, domain)
    stages = {"before": table.read()}

    def insert_events(events: DataFrame) -> None:
        stages["offered"], count = materialize_with_count(
            events.drop(*SEND_ORDER).withColumn("replayed", lit(True))
        )
        insert_new(table, stages["offered"], ["event_id"], count=count)

    take_in(records, domain, validator, warehouse, insert_events)
    stages["after"] = table.read()
    return union_all(
        df.select(
            "event_date", *alias_columns(domain=lit(domain.name), stage=lit(stage))
        )
        for stage, df in stages.items()
    )


@job
def file_replay_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    dump: str = "",
    sent_from: str = "",
    sent_before: str = "",
) -> DataFrame:
    """Replay dumped records into the event history and count the inserted events per domain and day.

    New archive files are ingested first, and the replay never modifies existing rows. `dump` is a
    directory of JSON Lines files; if omitted, the topics are dumped first. `sent_from` and `sent_before`
    are ISO timestamps that bound the record time, including for the generated dump. An interrupted
    replay is safe to rerun.
    """
    validator = Validator(
        load_contracts(spark, data_dir, settings, needed_topics=settings.topics)
    )
    warehouse = Warehouse(spark, settings.warehouse)
    time_filter = (
        col("record_time") >= instant_literal(sent_from) if sent_from else lit(True)
    )
    if sent_before:
        time_filter &= col("record_time") < instant_literal(sent_before)
    if not dump:
        dump = f"{scratch_folder(spark, 'dump').path}/records"
        write_dump(read_records(spark, data_dir, settings).filter(time_filter), dump)
    records = read_dump(spark, dump).filter(time_filter)
    records_by_domain = {
        d: records.filter(col("topic") == settings.topic(d)) for d in DOMAINS
    }
    replays = [
        partial(_replay_missing_events, warehouse, data_dir, settings, *item, validator)
        for item in records_by_domain.items()
    ]
    unknown_topic_records = validator.check(
        records.filter(~col("topic").isin(settings.topics))
    )
    *stages, _ = run_concurrently(
        spark,
        [*replays, partial(quarantine, unknown_topic_records, warehouse, OTHER_TOPICS)],
    )

    def count_rows(stage: str) -> Column:
        return count_if(col("stage") == stage)

    inserted = count_rows("after") - count_rows("before")
    metrics = alias_columns(
        rows_before=count_rows("before"),
        inserted=inserted,
        skipped=count_rows("offered") - inserted,
        rows_after=count_rows("after"),
    )
    return union_all(stages).groupBy("domain", "event_date").agg(*metrics)
