"""Contract validation that splits the incoming stream into accepted records and dead letters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from eventweir.functions.columns import alias_columns
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.scratch import cached
from eventweir.sources.topics import POSITION_COLUMNS, RECORD_COLUMNS, stream_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import BatchId, append_once, run_batches
from eventweir.validation.contracts import load_contracts
from eventweir.validation.faults import no_faults
from eventweir.validation.records import Validator, broken_rules, dead_letters, is_valid


@job
def contract_gate_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    validate: bool = True,
    check_formats: bool = True,
) -> DataFrame:
    """Route each record to the accepted or dead-letter table and return the validation results.

    Dead letters keep their topic position, raw value and all violations. If `validate` is false, all
    records are accepted; if `check_formats` is false, any string is a valid date or timestamp.
    """
    contracts = load_contracts(spark, data_dir, settings, needed_topics=settings.topics)
    warehouse = Warehouse(spark, settings.warehouse)
    accepted_table = warehouse.table("bronze", "accepted_records", "record_date")
    dead_letter_table = warehouse.table("quarantine", "dead_letters", "record_date")

    def route_batch(validated_records: DataFrame, batch: BatchId) -> None:
        with cached(validated_records):
            record_date = utc_date("record_time").alias("record_date")
            outputs = {
                accepted_table: validated_records.filter(is_valid()).select(
                    *RECORD_COLUMNS, record_date
                ),
                dead_letter_table: dead_letters(validated_records),
            }
            run_concurrently(
                spark,
                [partial(append_once, *output, batch) for output in outputs.items()],
            )

    records = stream_records(spark, data_dir, settings)
    if validate:
        validated_records = Validator(contracts, check_formats).check(records)
    else:
        validated_records = records.withColumn("faults", no_faults())
    run_batches("contract_gate", validated_records, route_batch, warehouse, settings)

    accepted_results = _select_validation_results(
        accepted_table.read().withColumn("faults", no_faults()), "accepted"
    )
    return accepted_results.unionByName(
        _select_validation_results(dead_letter_table.read(), "dead_letter")
    )


def _select_validation_results(records: DataFrame, destination: str) -> DataFrame:
    return records.select(
        *POSITION_COLUMNS,
        *alias_columns(
            destination=lit(destination),
            violations=size("faults"),
            broken_rules=broken_rules(),
        ),
    )
