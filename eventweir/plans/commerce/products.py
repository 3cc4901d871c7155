"""Product sales rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    count_distinct,
    desc,
    inline,
)

from eventweir.domains import ORDER
from eventweir.functions.business import (
    NON_REVENUE_ORDER_STATUSES,
    is_home_currency,
    fill_null_label,
    has_order_status,
)
from eventweir.functions.columns import sum_money, alias_columns, safe_divide
from eventweir.functions.times import utc_date, week_start
from eventweir.jobs import job
from eventweir.operators.baskets import find_frequent_pairs
from eventweir.operators.events import get_latest_events
from eventweir.operators.frames import top_n_per_group
from eventweir.settings import require_at_least
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize_with_count


@job
def top_products_by_category(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Rank the top products per category and week by units sold, excluding non-revenue orders."""
    item_fields = ["sku", "category", "quantity", "unit_price"]
    orders = get_latest_events(
        read_events(spark, data_dir, ORDER),
        ["order_id"],
        "order_status",
        "order_currency",
        arrays_zip(*[col(f"items.{name}").alias(name) for name in item_fields]).alias(
            "lines"
        ),
        week_start=week_start(utc_date(F.min("event_time"))),
    )
    lines = orders.filter(~has_order_status(*NON_REVENUE_ORDER_STATUSES)).select(
        "order_id", "week_start", "order_currency", inline("lines")
    )
    products = lines.groupBy(
        "week_start", fill_null_label("category").alias("category"), "sku"
    ).agg(
        *alias_columns(
            units=F.sum("quantity"),
            orders=count_distinct("order_id"),
            gross_brl=sum_money(
                col("quantity") * col("unit_price"), is_home_currency()
            ),
        )
    )
    keys = ["week_start", "category"]
    top_products = top_n_per_group(
        products, keys, [desc("units"), "sku"], top, "product_rank"
    )
    return top_products.select(
        *keys, "product_rank", "sku", "units", "orders", "gross_brl"
    )


@job
def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with confidence and lift.

    An order's basket is the set of products in its latest event. Large baskets are not truncated.
    """
    require_at_least(1, min_orders=min_orders)
    orders = get_latest_events(
        read_events(spark, data_dir, ORDER).withColumnRenamed("order_id", "basket"),
        ["basket"],
        array_distinct(array_compact("items.sku")).alias("items"),
    )
    baskets, basket_count = materialize_with_count(
        orders.select("basket", "items").filter("size(items) > 0")
    )
    confidence = safe_divide("together", "baskets_a")
    return find_frequent_pairs(baskets, min_orders).select(
        *alias_columns(
            sku_a=col("item_a"),
            sku_b=col("item_b"),
            pair_orders=col("together"),
            orders_a=col("baskets_a"),
            orders_b=col("baskets_b"),
            confidence=confidence,
            lift=confidence * basket_count / col("baskets_b"),
        )
    )
