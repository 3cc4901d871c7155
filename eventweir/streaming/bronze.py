"""The bronze layer: all raw records, in one append-only table per domain."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from eventweir.domains import DOMAINS, Domain
from eventweir.functions.envelope import envelope_field
from eventweir.functions.json_values import with_document
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.tables import Table
from eventweir.sources.topics import RECORD_COLUMNS, stream_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.memory import PRIOR_DELIVERIES, recalled, with_event_id_history
from eventweir.streaming.runner import BatchId, append_once, run_batches


def bronze_table_name(domain: Domain) -> str:
    return f"bronze_{domain.subject}_events"


def bronze_table(warehouse: Warehouse, domain: Domain) -> Table:
    return warehouse.table("bronze", bronze_table_name(domain), "event_date")


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Extract the unvalidated event id, type and time. `event_date` falls back to `record_time`."""
    envelope_columns = [
        envelope_field(name) for name in ("event_id", "event_type", "event_time")
    ]
    rows = with_document(records, "record_value").select(
        *RECORD_COLUMNS, *envelope_columns
    )
    return rows.withColumn(
        "event_date", utc_date(coalesce("event_time", "record_time"))
    )


def ingest(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
    after_write: Callable[[Domain], None] = lambda domain: None,
) -> None:
    """Stream the four topics into bronze, calling `after_write` per domain and batch.

    Each record is stored with the delivery history of its event id, for use by the silver layer.
    """

    def write_domain(rows: DataFrame, batch: BatchId, domain: Domain) -> None:
        domain_rows = rows.filter(col("topic") == settings.topic(domain))
        append_once(bronze_table(warehouse, domain), domain_rows, batch)
        after_write(domain)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with recalled(batch_df, batch) as rows:
            run_concurrently(
                warehouse.spark,
                [partial(write_domain, rows, batch, d) for d in DOMAINS],
            )

    records = stream_records(warehouse.spark, data_dir, settings, settings.topics)
    run_batches(
        "bronze",
        with_event_id_history(records, to_bronze_rows(records)),
        process_batch,
        warehouse,
        settings,
    )


@job
def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest every record from the four topics into the bronze tables and return their union.

    Records are routed by topic only. Malformed, invalid and duplicate records are all kept, so
    any downstream layer can be rebuilt from bronze.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    ingest(warehouse, data_dir, settings)
    tables = [bronze_table(warehouse, domain) for domain in DOMAINS]
    return union_all(
        t.read().select(lit(t.name).alias("bronze_table"), "*") for t in tables
    ).drop(PRIOR_DELIVERIES)
