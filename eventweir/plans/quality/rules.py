"""Cross-field business rules for a single event that a schema cannot express.

Each job maps rule names to the conditions a valid event must satisfy. Rules are evaluated on all
deliveries before deduplication, so only the few violations are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    datediff,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from eventweir.domains import ACTIVITY, ORDER, PAYMENT, TELEMETRY, Domain
from eventweir.functions.business import (
    CARD_METHODS,
    REVERSED_PAYMENT_STATUSES,
    is_breach,
    has_payment_status,
    severity,
)
from eventweir.functions.columns import (
    is_allowed_for_key,
    matching_condition_names,
    zero_if_null,
)
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.sources.archives import read_catalog, read_events

# Allowed platforms for each sales channel.
CHANNEL_PLATFORMS = {
    "web": ["web"],
    "mobile_app": ["android", "ios"],
    "call_center": ["backend_api"],
    "partner_api": ["backend_api"],
    "in_store": ["pos"],
}
# Allowed payment statuses for each order status, when the order requires payment.
ORDER_PAYMENT_STATUSES = {
    "created": ["pending"],
    "submitted": ["pending"],
    "confirmed": ["authorised"],
    "packed": ["captured"],
    "shipped": ["captured"],
    "delivered": ["captured"],
    "cancelled": ["failed", "refunded"],
    "returned": ["refunded"],
    "failed": ["failed"],
}
# Payment methods accepted in stores.
STORE_METHODS = ("cash", "debit_card", "credit_card", "pix")
# Allowed traffic channels for the website and the apps, and the channels that require a campaign ID.
WEB_CHANNELS = ("web", "email", "paid_media", "organic")
APP_CHANNELS = ("mobile_app", "push_notification", "paid_media", "organic")
CAMPAIGN_CHANNELS = ("paid_media", "email", "push_notification")
# Pages expected to have no referrer.
LANDING_PAGES = ("/", "/home")
EXPERIMENT_VARIANTS = ("A", "B", "C")
MAX_EXPERIMENTS = 2
MAX_PAYMENT_ATTEMPTS = 3
MAX_SETTLEMENT_DAYS = 2


def broken_rules(
    events: DataFrame, domain: Domain, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per event and violated rule. A rule that evaluates to null does not apply.

    Every domain also gets a `partition_key` rule: the partition key must equal the domain's entity ID.
    """
    rules = {**rules, "partition_key": col("partition_key") == col(domain.key)}
    violated_rules = matching_condition_names(
        {name: ~condition for name, condition in rules.items()}
    )
    return events.select(
        "event_id", id_column, explode(violated_rules).alias("rule")
    ).distinct()


def _present_exactly_if(column_name: str, condition: Column) -> Column:
    return col(column_name).isNotNull() == condition


def _build_channel_rules() -> dict[str, Column]:
    in_store = col("channel") == "in_store"
    return {
        "platform": is_allowed_for_key("platform", "channel", CHANNEL_PLATFORMS),
        "store_method": when(in_store, col("payment_method").isin(*STORE_METHODS)),
    }


@job
def order_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events with inconsistent shipping, payment, channel or key fields."""
    payment_required = col("payment_required")
    is_pickup_or_digital = col("fulfilment_type").isin("pickup", "digital")
    is_status_allowed = is_allowed_for_key(
        "payment_status", "order_status", ORDER_PAYMENT_STATUSES
    )
    rules = {
        "shipping": when(is_pickup_or_digital, zero_if_null("shipping_amount") == 0),
        "payment_status": when(payment_required, is_status_allowed).otherwise(
            isnull("payment_status")
        ),
        "payment_method": _present_exactly_if("payment_method", payment_required),
        **_build_channel_rules(),
    }
    return broken_rules(read_events(spark, data_dir, ORDER), ORDER, "order_id", rules)


@job
def payment_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment events with inconsistent status, method, settlement or channel fields."""
    method = col("payment_method")
    is_failed = has_payment_status("failed")
    is_settled_or_reversed = has_payment_status("settled", *REVERSED_PAYMENT_STATUSES)
    days_to_settle = datediff("settlement_date", utc_date("event_time"))
    max_attempts = when(is_failed, MAX_PAYMENT_ATTEMPTS).otherwise(1)
    rules = {
        "refund_status": when(
            col("is_refund"), has_payment_status(*REVERSED_PAYMENT_STATUSES)
        ),
        "failure_reason": _present_exactly_if("failure_reason", is_failed),
        "installments": _present_exactly_if("installments", method == "credit_card"),
        "card_brand": _present_exactly_if("card_brand", method.isin(*CARD_METHODS)),
        "payment_provider": _present_exactly_if("payment_provider", method != "cash"),
        "gateway_transaction_id": _present_exactly_if(
            "gateway_transaction_id", method != "cash"
        ),
        "settlement_date": _present_exactly_if(
            "settlement_date", is_settled_or_reversed
        ),
        "settlement_delay": days_to_settle.between(0, MAX_SETTLEMENT_DAYS),
        "payment_attempt": col("payment_attempt").between(1, max_attempts),
        **_build_channel_rules(),
    }
    return broken_rules(
        read_events(spark, data_dir, PAYMENT), PAYMENT, "payment_id", rules
    )


@job
def telemetry_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate telemetry readings against the metric and platform catalogs, where a matching entry exists."""

    def read_lookup(catalog_name: str, join_key: str) -> DataFrame:
        return read_catalog(spark, data_dir, catalog_name).select(
            join_key, struct("*").alias(catalog_name)
        )

    events = (
        read_events(spark, data_dir, TELEMETRY)
        .join(read_lookup("metric_catalog", "metric_name"), "metric_name", "left")
        .join(read_lookup("platform_catalog", "platform"), "platform", "left")
        .select("*", "metric_catalog.warning_at", "metric_catalog.critical_at")
    )
    metric = col("metric_catalog")
    platform = col("platform_catalog")
    expected_severity = severity("metric_value")
    reported_breach = coalesce("threshold_breached", lit(False))
    has_model = col("manufacturer").isNotNull() & col("model").isNotNull()
    is_known_model = array_contains(platform["models"], struct("manufacturer", "model"))
    network = col("network_type")
    rules = {
        "metric_type": col("metric_type") == metric["metric_type"],
        "metric_unit": col("metric_unit") == metric["metric_unit"],
        "value_range": col("metric_value").between(
            metric["usual_min"], metric["usual_max"]
        ),
        "severity": when(
            metric.isNotNull(), col("severity").eqNullSafe(expected_severity)
        ),
        "threshold_breached": when(
            metric.isNotNull(), reported_breach == is_breach(expected_severity)
        ),
        "device_type": array_contains(platform["device_types"], col("device_type")),
        "os_release": array_contains(
            platform["os_releases"], struct("os_name", "os_version")
        ),
        "model": when(has_model, is_known_model),
        "network_type": when(network.isNull(), platform["network_optional"]).otherwise(
            array_contains(platform["network_types"], network)
        ),
    }
    return broken_rules(events, TELEMETRY, "device_id", rules)


@job
def activity_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity events with inconsistent device, channel, referrer, campaign or experiment fields."""
    is_web = col("platform") == "web"
    channel = col("channel")
    device = col("device_type")
    experiment_ids = col("experiment_assignments.experiment_id")
    variants = col("experiment_assignments.variant")
    rules = {
        "device_type": device.isin("mobile", "tablet")
        | ((device == "desktop") & is_web),
        "channel": when(is_web, channel.isin(*WEB_CHANNELS)).otherwise(
            channel.isin(*APP_CHANNELS)
        ),
        "referrer": _present_exactly_if("referrer", ~col("page").isin(*LANDING_PAGES)),
        "campaign_id": _present_exactly_if(
            "campaign_id", channel.isin(*CAMPAIGN_CHANNELS)
        ),
        "experiments": (array_size(experiment_ids) <= MAX_EXPERIMENTS)
        & (array_distinct(experiment_ids) == experiment_ids)
        & (array_size(array_except(variants, lit(list(EXPERIMENT_VARIANTS)))) == 0),
    }
    return broken_rules(
        read_events(spark, data_dir, ACTIVITY), ACTIVITY, "user_id", rules
    )
