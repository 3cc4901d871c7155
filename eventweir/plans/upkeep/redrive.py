"""Revalidate and redrive stored dead letters after a contract change."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, json_tuple, lit, struct, when

from eventweir.functions.columns import alias_columns
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.operators.skew import join_lookup, filter_by_keys
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.scratch import materialize_with_count
from eventweir.sources.topics import POSITION_COLUMNS, RECORD_COLUMNS
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.silver import SilverTable, silver_tables, stream_into
from eventweir.validation.intake import OTHER_TOPICS, SEND_ORDER, dead_letter_table
from eventweir.validation.records import broken_rules, dead_letters, is_valid


def _classify_dead_letters(
    silver: SilverTable, checked: DataFrame, count: int, added: list[str]
) -> DataFrame:
    """Label a domain's revalidated dead letters as recovered or duplicate. Invalid rows get no outcome."""
    json_fields = json_tuple("record_value", "event_id", *added).alias(
        "event_id", *added
    )
    valid = checked.filter(is_valid()).select("*", json_fields)
    existing_ids = filter_by_keys(
        silver.table.read().select("event_id"), valid, ["event_id"], count
    )
    first_deliveries = valid.groupBy("event_id").agg(
        F.min(struct(*SEND_ORDER)).alias("first")
    )
    first_deliveries = first_deliveries.join(existing_ids, "event_id", "left_anti")
    outcome = when(struct(*SEND_ORDER) == col("first"), "recovered").otherwise(
        "duplicate"
    )
    classified = join_lookup(
        valid, first_deliveries, ["event_id"], "left", fact_count=count
    ).withColumn("outcome", outcome)
    return union_all([classified, checked.filter(~is_valid())])


def _apply_redrive(
    warehouse: Warehouse, silver: SilverTable, checked: DataFrame
) -> None:
    silver.recover(checked)
    dead_letter_table(warehouse, silver.domain.subject).overwrite(dead_letters(checked))


def _revalidate_dead_letters(
    warehouse: Warehouse, tables: list[SilverTable]
) -> Mapping[SilverTable, tuple[DataFrame, int]]:
    def revalidate(silver: SilverTable) -> tuple[DataFrame, int]:
        records = (
            dead_letter_table(warehouse, silver.domain.subject)
            .read()
            .select(*RECORD_COLUMNS)
        )
        return materialize_with_count(silver.validator.check(records))

    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark, [partial(revalidate, silver) for silver in tables]
            ),
        )
    )


@job
def dead_letter_redrive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    new_members: str = "tenant",
    load_first: bool = True,
) -> DataFrame:
    """Add optional string fields to all contracts and redrive the dead letters that are now valid into silver.

    With `load_first`, new topic records are first loaded under the old contracts. The redrive itself
    reads no topics. Each dead letter is classified as `still_invalid` (kept with its current validation
    errors), `recovered`, or a `duplicate` of a stored or recovered event. The new columns are added to
    the silver schema without replacing or rewriting existing rows. Afterwards, pass the new
    fields as `added_members` to the jobs that load silver.

    Outcomes are persisted before any records are moved, so an interrupted redrive can be rerun and
    returns the same report. Rerunning a completed redrive finds only the records that are still invalid.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    report = warehouse.table("quarantine", "last_redrive")
    settings = replace(settings, keep_running=False)
    evolved_settings = replace(
        settings, added_members=f"{settings.added_members},{new_members}"
    )
    added_fields = evolved_settings.added_names
    is_resumed = report.mark("unfinished") == added_fields
    if load_first and not is_resumed:
        stream_into(
            silver_tables(warehouse, data_dir, settings), warehouse, data_dir, settings
        )

    revalidated = _revalidate_dead_letters(
        warehouse, silver_tables(warehouse, data_dir, evolved_settings)
    )
    if not is_resumed:
        classified = run_concurrently(
            spark,
            [
                partial(_classify_dead_letters, silver, *result, added_fields)
                for silver, result in revalidated.items()
            ],
        )
        unknown_topic_table = dead_letter_table(warehouse, OTHER_TOPICS)
        outcomes = union_all(
            [
                *classified,
                *([unknown_topic_table.read()] if unknown_topic_table.exists else []),
            ]
        ).select(
            *POSITION_COLUMNS,
            *alias_columns(
                outcome=coalesce("outcome", lit("still_invalid")),
                broken_rules=broken_rules(),
            ),
            "event_id",
            *added_fields,
        )
        report.overwrite(outcomes, {"unfinished": added_fields})
    run_concurrently(
        spark,
        [
            partial(_apply_redrive, warehouse, silver, df)
            for silver, (df, _) in revalidated.items()
        ],
    )
    report.set_marks({"unfinished": None})
    return report.read()
