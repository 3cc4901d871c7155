"""Register warehouse tables in the Spark catalog under names such as `gold.gold_order_metrics_5m`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventweir.domains import ACTIVITY, DOMAINS
from eventweir.functions.columns import quoted
from eventweir.jobs import job
from eventweir.operators.folds import AggregationSpec, read_current_rows
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.bronze import bronze_table_name
from eventweir.streaming.entities import (
    SESSION_INTERNAL_COLUMNS,
    SESSIONS_TABLE,
    build_user_sessions,
)
from eventweir.streaming.following import process_source_changes, require_same_source
from eventweir.streaming.layers import ACTIVE_USER_METRICS, GOLD_TABLES, update_layers
from eventweir.streaming.memory import PRIOR_DELIVERIES
from eventweir.streaming.silver import BOOKKEEPING

_HIDDEN_COLUMNS = {
    "bronze": [PRIOR_DELIVERIES],
    "silver": [*BOOKKEEPING, *SESSION_INTERNAL_COLUMNS],
    "gold": [],
}


def register_namespaces(warehouse: Warehouse, namespaces: Mapping[str, str]) -> None:
    """Register each stored table in the given layers as a view in that layer's namespace.

    Views copy no data and resolve the latest table version at query time, so later loads appear
    automatically. They persist as long as the catalog does. Re-register to pick up new columns.
    """

    def register_view(layer: str, table: Table) -> None:
        columns = read_current_rows(table).drop(*_HIDDEN_COLUMNS[layer]).columns
        view_name = f"{quoted(namespaces[layer])}.{quoted(table.name)}"
        select_list = ", ".join(map(quoted, columns))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM ({_current_rows_sql(table)})"
        )

    for layer, namespace in namespaces.items():
        warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
        run_concurrently(
            warehouse.spark,
            [
                partial(register_view, layer, t)
                for t in warehouse.stored_tables(layer).values()
            ],
        )


def _current_rows_sql(table: Table) -> str:
    _write_schema_file(table)
    partition_path_sql = "'load=' || load" + (
        f" || '/{table.date_column}=' || {table.date_column}"
        if table.date_column
        else ""
    )
    active_paths_sql = (
        f"SELECT max_by(folders, number) FROM json.{quoted(table.versions.path)}"
    )
    snapshot_sql = f"(SELECT * FROM parquet.{quoted(table.data.path)} WHERE array_contains(({active_paths_sql}), {partition_path_sql}))"
    aggregation = AggregationSpec.of(table)
    return aggregation.sql(snapshot_sql) if aggregation else snapshot_sql


def _write_schema_file(table: Table) -> None:
    """Write an empty Parquet file with the table's full schema.

    Spark SQL infers a directory's schema from its first file, so this exposes every column even
    when the table is empty.
    """
    empty_df = table.read([]).drop(table.date_column or "")
    # Name the directory so that the schema with the most columns sorts first.
    schema_dir = f"load=columns{9999 - len(empty_df.columns)}"
    if table.date_column:
        schema_dir += f"/{table.date_column}=1970-01-01"
    if not table.data.exists(schema_dir):
        with table.data.publishing(schema_dir) as staging_path:
            empty_df.write.parquet(staging_path)


def _update_sessions(warehouse: Warehouse) -> None:
    activity = warehouse.table("silver", ACTIVITY.silver)
    sessions = warehouse.table("silver", SESSIONS_TABLE, "last_date")
    require_same_source(sessions, activity.name)
    process_source_changes(
        activity,
        sessions,
        lambda _, commit_metadata: sessions.overwrite(
            build_user_sessions(activity.read()), commit_metadata
        ),
    )


@job
def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    bronze: str = "bronze",
    silver: str = "silver",
    gold: str = "gold",
    load_first: bool = True,
) -> DataFrame:
    """Register the layers in three catalog namespaces and return row counts and freshness for their main tables.

    With `load_first`, new topic records are ingested into the layers and user sessions are rebuilt
    from silver. Otherwise only the warehouse is required, which lets a new Spark session register
    the same views in its own catalog.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    namespaces = {"bronze": bronze, "silver": silver, "gold": gold}
    if load_first:
        update_layers(warehouse, data_dir, replace(settings, keep_running=False))
        _update_sessions(warehouse)
    register_namespaces(warehouse, namespaces)

    freshness_columns = [
        *[("bronze", bronze_table_name(domain), "record_time") for domain in DOMAINS],
        *[("silver", domain.silver, "event_time") for domain in DOMAINS],
        ("silver", SESSIONS_TABLE, "session_end"),
        *[
            ("gold", gold_table.name, "window_start")
            for gold_table in GOLD_TABLES
            if gold_table is not ACTIVE_USER_METRICS
        ],
    ]
    stats_queries = [
        f"""SELECT :{layer} AS namespace, '{name}' AS table_name, count(*) AS row_count, max({time_column}) AS newest_time
            FROM {quoted(namespaces[layer])}.{name}"""
        for layer, name, time_column in freshness_columns
        if warehouse.table(layer, name).exists
    ]
    if not stats_queries:
        raise FileNotFoundError(f"no layer has been written in {warehouse.root.path}")
    return spark.sql(" UNION ALL ".join(stats_queries), args=namespaces)
