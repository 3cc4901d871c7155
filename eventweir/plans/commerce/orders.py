"""Order lifecycle reports: line items, status history, fulfilment times and hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    when,
)

from eventweir.domains import MONEY_TOTAL, ORDER
from eventweir.functions.business import (
    NON_REVENUE_ORDER_STATUSES,
    is_home_currency,
    fill_null_label,
    has_order_status,
)
from eventweir.functions.columns import (
    is_non_empty,
    zero_money_if_null,
    alias_columns,
    safe_divide,
)
from eventweir.functions.json_values import number_member, with_document
from eventweir.functions.times import HOUR, micros_between
from eventweir.jobs import job
from eventweir.operators.events import (
    EVENT_ORDER,
    get_latest_events,
    sortable_event_struct,
)
from eventweir.operators.hierarchy import aggregate_descendants
from eventweir.operators.quantiles import describe_distribution
from eventweir.operators.timeline import Timeline, running_count
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize


@job
def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items of each order's latest event into lines; an empty order gets line 0."""
    header_cols = ["merchant_id", "order_status", "order_currency"]
    orders = get_latest_events(
        read_events(spark, data_dir, ORDER), ["order_id"], *header_cols, "items"
    )
    lines = orders.select(
        "order_id", *header_cols, posexplode_outer("items").alias("index", "item")
    )
    gross = col("item.quantity") * col("item.unit_price")
    discount = when(
        col("index").isNotNull(), zero_money_if_null("item.discount_amount")
    )
    item_fields = (
        "item_id",
        "sku",
        "product_name",
        "category",
        "quantity",
        "unit_price",
    )
    return lines.select(
        "order_id",
        coalesce(col("index") + 1, lit(0)).alias("line_no"),
        *header_cols,
        *[f"item.{name}" for name in item_fields],
        gross.cast(MONEY_TOTAL).alias("line_gross"),
        discount.alias("line_discount"),
        (gross - discount).cast(MONEY_TOTAL).alias("line_net"),
    )


@job
def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 order history with one validity period per run of identical statuses.

    Periods are contiguous and support point-in-time lookups. A recurring status starts a new period.
    """
    raw_events = read_events(spark, data_dir, ORDER).select(
        *EVENT_ORDER, "order_id", "order_status"
    )
    starts_period = ~col("order_status").eqNullSafe(col("status_before"))
    events = (
        Timeline.of(raw_events.distinct(), ["order_id"], EVENT_ORDER, like=raw_events)
        .previous(status_before="order_status")
        .running(own_period=running_count(starts_period))
        .rows
    )
    # The event that starts a period also closes the previous one, so assign it to both.
    own_period = col("own_period")
    periods = when(
        starts_period & (own_period > 1), array(own_period, own_period - 1)
    ).otherwise(array(own_period))
    in_period = col("period_no") == own_period
    valid_to = F.min(when(~in_period, col("event_time")))
    status = when(in_period, col("order_status")).otherwise(col("status_before"))
    return (
        events.withColumn("period_no", explode(periods.cast("array<int>")))
        .groupBy("order_id", "period_no", status.alias("order_status"))
        .agg(
            *alias_columns(
                previous_status=F.min(
                    when(in_period & starts_period, col("status_before"))
                ),
                valid_from=F.min("event_time"),
                valid_to=valid_to,
                event_count=count_if(in_period),
                is_current=valid_to.isNull(),
            )
        )
    )


@job
def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and promised delivery hours per fulfilment type and region.

    Duration runs from an order's first `created` to its first `delivered` event. Promised hours come
    from the `estimated_delivery_hours` property at creation. Percentiles are exact.
    """
    events = read_events(spark, data_dir, ORDER).filter(
        has_order_status("created", "delivered")
    )
    creation_event = sortable_event_struct(
        "fulfilment_type", "region", "event_properties"
    )
    orders = events.groupBy("order_id").agg(
        F.min(when(has_order_status("created"), creation_event)).alias("created"),
        F.min(when(has_order_status("delivered"), col("event_time"))).alias(
            "delivered_time"
        ),
    )
    delivered = orders.filter("delivered_time >= created.event_time")
    promised_hours = number_member("estimated_delivery_hours")
    deliveries = with_document(delivered, "created.event_properties").select(
        fill_null_label("created.fulfilment_type").alias("fulfilment_type"),
        "created.region",
        *alias_columns(
            took=micros_between("created.event_time", "delivered_time"),
            promise=promised_hours,
        ),
    )
    keys = ["fulfilment_type", "region"]
    count_conditions = {
        "promised_orders": col("promise").isNotNull(),
        "on_time": col("took") / HOUR <= col("promise"),
    }
    return describe_distribution(
        deliveries, keys, "took", [50, 90], count_conditions
    ).select(
        *keys,
        col("rows").alias("orders"),
        *[(col(name) / HOUR).alias(f"{name}_hours") for name in ("mean", "p50", "p90")],
        "promised_orders",
        safe_divide("on_time", "promised_orders").alias("on_time_share"),
    )


@job
def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up split and replacement orders to all their ancestor orders, at any depth.

    Uses the latest state of each order. Empty or unknown parent IDs are ignored.
    """
    events = read_events(spark, data_dir, ORDER)
    orders = get_latest_events(
        events,
        ["order_id"],
        *alias_columns(
            parent=col("parent_order_id"),
            open_descendants=(
                ~has_order_status("delivered", *NON_REVENUE_ORDER_STATUSES)
            ).cast("int"),
            gross=zero_money_if_null(when(is_home_currency(), col("order_amount"))),
        ),
    )
    edges = materialize(
        orders.filter(
            is_non_empty("parent") & (col("parent") != col("order_id"))
        ).select(
            *alias_columns(node=col("order_id"), descendants=lit(1)),
            "parent",
            "open_descendants",
            "gross",
        )
    )
    child_counts = edges.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    known_orders = events.select(col("order_id").alias("node")).distinct()
    return (
        aggregate_descendants(edges, ["descendants", "open_descendants", "gross"])
        .join(child_counts, "node")
        .join(known_orders, "node", "left_semi")
        .select(
            col("node").alias("order_id"),
            "children",
            "descendants",
            col("generations").cast("int"),
            "open_descendants",
            col("gross").cast(MONEY_TOTAL).alias("descendant_gross_brl"),
        )
    )
