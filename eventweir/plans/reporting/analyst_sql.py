"""SQL for analysts: stable view names over the archives and warehouse, and jobs that query them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from eventweir.domains import ACTIVITY, DOMAINS, ORDER, PAYMENT, TELEMETRY
from eventweir.functions.business import HOME_CURRENCY, NON_REVENUE_ORDER_STATUSES
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.events import EVENT_ORDER
from eventweir.operators.folds import read_current_rows
from eventweir.operators.frames import top_n_per_group
from eventweir.settings import ALL_DATES, DEFAULT_SETTINGS, DateRange, Settings
from eventweir.sources.archives import read_catalog, read_events
from eventweir.sources.files import Folder
from eventweir.sources.topics import TOPIC_RECORDS_TABLE, read_records
from eventweir.sources.warehouse import TABLE_NAMESPACES, Warehouse
from eventweir.streaming.bronze import bronze_table_name, to_bronze_rows
from eventweir.streaming.entities import SESSIONS_TABLE, build_user_sessions
from eventweir.streaming.gold import (
    ACTIVITY_METRICS,
    ORDER_METRICS,
    PAYMENT_METRICS,
    TELEMETRY_METRICS,
)
from eventweir.streaming.silver import device_metrics

TOP_MERCHANTS_SQL = """
WITH merchants AS (
    SELECT region, merchant_id, count(*) AS orders, count(DISTINCT user_id) AS buyers,
           CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM current_orders
    WHERE order_currency = :currency AND NOT array_contains(:lost_statuses, order_status)
    GROUP BY region, merchant_id
), with_totals AS (
    SELECT region, merchant_id, grouping(merchant_id) AS is_total, sum(orders) AS orders, sum(buyers) AS buyers,
           CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue
    FROM merchants GROUP BY region, ROLLUP (merchant_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY is_total DESC, revenue DESC, merchant_id) AS place
    FROM with_totals
), best AS (
    SELECT *, first(revenue) OVER (PARTITION BY region ORDER BY place) AS region_revenue
    FROM ranked WHERE place <= :top + 1
)
SELECT region, place - 1 AS merchant_rank, merchant_id, orders, buyers, revenue,
       try_divide(double(revenue), double(region_revenue)) AS revenue_share
FROM best WHERE place > 1
"""

DAILY_ORDER_FLOW_SQL = """
WITH delivered AS (
    SELECT event_date, count(*) AS deliveries FROM order_events GROUP BY event_date
), kept AS (
    SELECT event_date, count(*) AS events, count(DISTINCT merchant_id) AS merchants
    FROM silver_orders GROUP BY event_date
), windows AS (
    SELECT window_date, sum(orders) AS orders
    FROM gold_order_metrics_5m GROUP BY window_date, window_start
), placed AS (
    SELECT window_date AS event_date, sum(orders) AS orders, max(orders) AS peak_orders_5m
    FROM windows GROUP BY window_date
)
SELECT * FROM delivered FULL JOIN kept USING (event_date) FULL JOIN placed USING (event_date)
"""


def _get_latest_per_key(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest event per key, using a ranking window so that column pruning works on the view."""
    return top_n_per_group(
        events, keys, [desc(name) for name in EVENT_ORDER], 1, "_n"
    ).drop("_n")


def register_archives(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> None:
    """Register the four archives (with `event_date` added), `current_orders` and `current_payments` as temp views.

    If a date range is given, the views contain and scan only the events in that range.
    """
    for domain in DOMAINS:
        events = read_events(spark, data_dir, domain, dates)
        events.withColumn("event_date", utc_date("event_time")).createOrReplaceTempView(
            domain.archive
        )
    for domain, key in ((ORDER, "order_id"), (PAYMENT, "payment_id")):
        _get_latest_per_key(spark.table(domain.archive), key).createOrReplaceTempView(
            f"current_{domain.name}s"
        )


def register_layers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: DateRange = ALL_DATES,
) -> None:
    """Register the archives and the bronze, silver, gold and quarantine tables as temp views.

    If a bronze table, silver event or session table, or gold window table is missing from the
    warehouse, its view is computed from `data_dir` instead.
    """
    register_archives(spark, data_dir, dates)
    # Duplicates share an event time. Partitioning by time and date allows predicate pushdown through the window.
    views = {
        d.silver: _get_latest_per_key(
            spark.table(d.archive), "event_date", "event_time", "event_id"
        )
        for d in DOMAINS
    }
    views[TELEMETRY.silver] = device_metrics(
        views[TELEMETRY.silver], read_catalog(spark, data_dir, "metric_catalog")
    )
    for gold_table in (
        ORDER_METRICS,
        PAYMENT_METRICS,
        ACTIVITY_METRICS,
        TELEMETRY_METRICS,
    ):
        views[gold_table.name] = gold_table.compute(
            spark.table(gold_table.domain.archive)
            .select(*gold_table.event_columns)
            .distinct()
        )
    if Folder(spark, data_dir).exists(f"{TOPIC_RECORDS_TABLE}.parquet"):
        for domain in DOMAINS:
            views[bronze_table_name(domain)] = to_bronze_rows(
                read_records(spark, data_dir, settings, [settings.topic(domain)])
            )
    if settings.warehouse:
        warehouse = Warehouse(spark, settings.warehouse)
        for namespace in TABLE_NAMESPACES:
            views |= {
                name: read_current_rows(table)
                for name, table in warehouse.stored_tables(namespace).items()
            }
    views.setdefault(SESSIONS_TABLE, build_user_sessions(views[ACTIVITY.silver]))
    for name, view in views.items():
        view.createOrReplaceTempView(name)


@job
def adhoc_sql_queries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: DateRange = ALL_DATES,
    *,
    statement: str = DAILY_ORDER_FLOW_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL statement with `:name` parameters against the archives and the three layers.

    The default statement compares daily order counts across raw deliveries, silver and gold. To
    prune scans, filter stored tables on their date partition column, and filter archives on
    `event_time` or pass a date range.
    """
    register_layers(spark, data_dir, settings, dates)
    return spark.sql(statement, args=dict(parameters or {}))


@job
def sql_top_merchants(
    spark: SparkSession, data_dir: str, *, top: int = 10, currency: str = HOME_CURRENCY
) -> DataFrame:
    """Rank each region's top merchants by revenue from their current orders, using Spark SQL."""
    register_archives(spark, data_dir)
    parameters = {
        "top": top,
        "currency": currency,
        "lost_statuses": list(NON_REVENUE_ORDER_STATUSES),
    }
    return spark.sql(TOP_MERCHANTS_SQL, args=parameters)
