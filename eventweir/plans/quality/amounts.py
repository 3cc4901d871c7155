"""Reconcile the amounts reported in order and payment events against recomputed values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, col, greatest, least, lit, when

from eventweir.domains import MONEY_TOTAL, ORDER, PAYMENT
from eventweir.functions.business import (
    REVERSED_PAYMENT_STATUSES,
    SUCCESSFUL_PAYMENT_STATUSES,
    has_payment_status,
)
from eventweir.functions.columns import zero_money_if_null, alias_columns
from eventweir.jobs import job
from eventweir.operators.events import deduplicate_events
from eventweir.sources.archives import read_events


def _sum_over_items(get_value: Callable[[Column], Column], data_type: str) -> Column:
    """Sum a value over the `items` array without exploding it. Return null if the order has no items."""
    total = aggregate(
        "items",
        lit(0).cast(data_type),
        lambda acc, item: (acc + get_value(item)).cast(data_type),
    )
    return when(array_size("items") > 0, total)


@job
def order_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order event's totals and flag reported totals that do not match exactly.

    Gross, discount and units are computed from the line items. Net is computed from the order-level
    amounts and floored at zero. A comparison with a null operand is null and ignored by `reconciled`.
    """
    discount = zero_money_if_null("discount_amount")
    charges = zero_money_if_null("shipping_amount") + zero_money_if_null("tax_amount")
    net = greatest(col("order_amount") - discount + charges, lit(0))
    computed_totals = {
        "computed_gross": _sum_over_items(
            lambda item: item["quantity"] * item["unit_price"], MONEY_TOTAL
        ),
        "computed_discount": _sum_over_items(
            lambda item: zero_money_if_null(item["discount_amount"]), MONEY_TOTAL
        ),
        "computed_units": _sum_over_items(lambda item: item["quantity"], "bigint"),
        "computed_net": net.cast(MONEY_TOTAL),
    }
    checks = {
        "gross_ok": col("order_amount") == col("computed_gross"),
        "discount_ok": discount == col("computed_discount"),
        "units_ok": col("item_count") == col("computed_units"),
        "net_ok": col("net_amount") == col("computed_net"),
    }
    events = read_events(spark, data_dir, ORDER).withColumns(computed_totals)
    check_results = deduplicate_events(
        events, "order_id", *computed_totals, *alias_columns(**checks)
    )
    return check_results.withColumn("reconciled", least(lit(True), *checks))


@job
def payment_amount_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment event's reported amounts with the amounts expected for its status."""
    is_refund = col("is_refund")
    is_reversed = has_payment_status(*REVERSED_PAYMENT_STATUSES)
    stage_conditions = {
        "authorised": is_refund
        | is_reversed
        | has_payment_status(*SUCCESSFUL_PAYMENT_STATUSES),
        "captured": is_reversed
        | (~is_refund & has_payment_status("captured", "settled")),
        "refunded": is_refund | is_reversed,
    }
    expected = {
        stage: when(condition, col("payment_amount"))
        for stage, condition in stage_conditions.items()
    }
    return deduplicate_events(
        read_events(spark, data_dir, PAYMENT),
        "payment_id",
        "payment_status",
        *[amount.alias(f"expected_{stage}") for stage, amount in expected.items()],
        *[
            col(f"{stage}_amount").eqNullSafe(amount).alias(f"{stage}_ok")
            for stage, amount in expected.items()
        ],
    )
