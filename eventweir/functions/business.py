"""Business definitions shared across jobs to keep their metrics consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from eventweir.functions.columns import ColumnOrName, to_column, safe_divide

HOME_CURRENCY = "BRL"
NONE_LABEL = "(none)"

# Order statuses excluded from revenue.
NON_REVENUE_ORDER_STATUSES = ("cancelled", "returned", "failed")
# Payment statuses that count as a success.
SUCCESSFUL_PAYMENT_STATUSES = ("authorised", "captured", "settled")
# Payment statuses where the funds were returned to the buyer.
REVERSED_PAYMENT_STATUSES = ("refunded", "chargeback")
CARD_METHODS = ("credit_card", "debit_card")


def is_home_currency(currency_col: str = "order_currency") -> Column:
    return col(currency_col) == HOME_CURRENCY


def has_order_status(*statuses: str) -> Column:
    return col("order_status").isin(*statuses)


def has_payment_status(*statuses: str) -> Column:
    return col("payment_status").isin(*statuses)


def has_action_type(*action_types: str) -> Column:
    return col("action_type").isin(*action_types)


def has_metric_name(*metric_names: str) -> Column:
    return col("metric_name").isin(*metric_names)


def is_revenue() -> Column:
    """Return true for home-currency orders that are not cancelled, returned or failed."""
    return is_home_currency() & ~has_order_status(*NON_REVENUE_ORDER_STATUSES)


def success_rate(successes: ColumnOrName, failures: ColumnOrName) -> Column:
    """Return successes / (successes + failures), or null if the total is zero."""
    return safe_divide(successes, to_column(successes) + to_column(failures))


def severity(value: ColumnOrName) -> Column:
    """Classify a value as critical, warning or info using `critical_at` and `warning_at`; null if both are null."""
    return (
        when(to_column(value) >= col("critical_at"), "critical")
        .when(to_column(value) >= col("warning_at"), "warning")
        .when(coalesce("warning_at", "critical_at").isNotNull(), "info")
    )


def is_breach(level: ColumnOrName) -> Column:
    """Return true if the severity is warning or critical. The result is never null."""
    return coalesce(to_column(level).isin("warning", "critical"), lit(False))


def fill_null_label(text: ColumnOrName) -> Column:
    """Replace nulls in a grouping column with a placeholder label."""
    return coalesce(to_column(text), lit(NONE_LABEL))
