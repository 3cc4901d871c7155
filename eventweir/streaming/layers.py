"""End-to-end medallion pipeline: from the topics through bronze, silver and gold to the dashboard.

Each layer reads the stored upstream layer and records its source position, so stopping between any
two writes causes no data loss or duplicates. The four domains are processed concurrently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from eventweir.domains import ACTIVITY
from eventweir.functions.business import is_home_currency, success_rate
from eventweir.functions.columns import sum_money, alias_columns, zero_if_null
from eventweir.jobs import job
from eventweir.operators.folds import read_current_rows, aggregate_each
from eventweir.operators.frames import union_all
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.tables import CommitMetadata, Table
from eventweir.sources.topics import RECORD_COLUMNS
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.bronze import bronze_table, ingest
from eventweir.streaming.following import process_source_changes, get_source_position
from eventweir.streaming.gold import (
    ACTIVITY_METRICS,
    ORDER_METRICS,
    PAYMENT_METRICS,
    WindowMetrics,
    build_telemetry_metrics,
)
from eventweir.streaming.memory import PRIOR_DELIVERIES
from eventweir.streaming.silver import SilverTable, silver_tables

# Distinct user counts aren't additive across regions, so the dashboard needs a separate count per window.
ACTIVE_USER_METRICS = WindowMetrics(
    name="gold_active_users_5m",
    domain=ACTIVITY,
    keys=(),
    inputs=("user_id",),
    measures=lambda: alias_columns(event_count=count("event_id")),
    folds=aggregate_each("sum({})", "event_count", "active_users"),
    distinct={"active_users": ["user_id"]},
)
DEVICE_METRICS = build_telemetry_metrics("stated_breached")
GOLD_TABLES = (
    ORDER_METRICS,
    PAYMENT_METRICS,
    ACTIVITY_METRICS,
    ACTIVE_USER_METRICS,
    DEVICE_METRICS,
)


class _DomainLayers:
    """The bronze, silver and gold tables of one domain."""

    def __init__(self, warehouse: Warehouse, silver: SilverTable) -> None:
        self._warehouse = warehouse
        self._bronze = bronze_table(warehouse, silver.domain)
        self._silver = silver
        self._gold = [
            metrics for metrics in GOLD_TABLES if metrics.domain is silver.domain
        ]

    def catch_up(self) -> None:
        process_source_changes(
            self._bronze, self._silver.table, self._merge_into_silver
        )
        self._for_gold(WindowMetrics.refresh)

    def rebuild(self) -> None:
        self._silver.rebuild(
            self._bronze.read().select(*RECORD_COLUMNS),
            get_source_position(self._bronze),
            self._stream,
        )
        self._for_gold(WindowMetrics.rebuild)

    @property
    def _stream(self) -> str:
        """The bronze table's name, which identifies the stream because only one stream ever writes to it."""
        return self._bronze.name

    def _merge_into_silver(
        self, new_records: DataFrame, metadata: CommitMetadata
    ) -> None:
        self._silver.merge(
            new_records.select(*RECORD_COLUMNS, PRIOR_DELIVERIES),
            metadata,
            self._stream,
        )

    def _for_gold(
        self, operation: Callable[[WindowMetrics, Warehouse, Table], None]
    ) -> None:
        tasks = [
            partial(operation, metrics, self._warehouse, self._silver.table)
            for metrics in self._gold
        ]
        run_concurrently(self._warehouse.spark, tasks)


def update_layers(
    warehouse: Warehouse, data_dir: str, settings: Settings, *, rebuild: bool = False
) -> None:
    """Update bronze, silver and gold from the topics or, with `rebuild`, recompute silver and gold from bronze."""
    silver_layer = silver_tables(warehouse, data_dir, settings)
    layers = {
        silver.domain: _DomainLayers(warehouse, silver) for silver in silver_layer
    }
    if rebuild:
        run_concurrently(
            warehouse.spark,
            [domain_layers.rebuild for domain_layers in layers.values()],
        )
    else:
        ingest(warehouse, data_dir, settings, lambda domain: layers[domain].catch_up())
        # Even with no new batches, bronze may be ahead if the standalone ingest job loaded it.
        run_concurrently(
            warehouse.spark,
            [domain_layers.catch_up for domain_layers in layers.values()],
        )


def build_dashboard(warehouse: Warehouse) -> DataFrame:
    """Combine the stored gold tables into business metrics per five-minute window."""

    def read_gold(metrics: WindowMetrics) -> DataFrame:
        return read_current_rows(metrics.table(warehouse))

    gross_brl = when(is_home_currency(), col("gross_amount")).alias("gross_brl")
    device_measures = alias_columns(
        event_count=F.sum("readings"),
        devices=count_distinct("device_id"),
        breaches=F.sum("breaches"),
    )
    metric_dfs = [
        read_gold(ORDER_METRICS).select(
            "window_start", "event_count", "orders", gross_brl
        ),
        read_gold(PAYMENT_METRICS).select(
            "window_start", "event_count", "successes", "failures"
        ),
        read_gold(ACTIVE_USER_METRICS).select(
            "window_start", "event_count", "active_users"
        ),
        read_gold(DEVICE_METRICS).groupBy("window_start").agg(*device_measures),
    ]
    successes = zero_if_null(F.sum("successes"))
    failures = zero_if_null(F.sum("failures"))
    measures = alias_columns(
        event_count=F.sum("event_count"),
        orders=zero_if_null(F.sum("orders")),
        gross_brl=sum_money("gross_brl"),
        payment_successes=successes,
        payment_failures=failures,
        success_rate=success_rate(successes, failures),
        **{
            name: zero_if_null(F.sum(name))
            for name in ("active_users", "devices", "breaches")
        },
    )
    return union_all(metric_dfs).groupBy("window_start").agg(*measures)


@job
def layers_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Stream the topics through bronze, silver and gold, and return the business dashboard.

    With `rebuild`, no topic is read: silver and gold are recomputed from bronze, for example
    after a contract change. Existing dead-letter records are retained as an audit trail.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    update_layers(warehouse, data_dir, settings, rebuild=rebuild)
    return build_dashboard(warehouse)
