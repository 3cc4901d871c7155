"""Check the free-form properties of each event type for expected keys and values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
)

from eventweir.domains import ACTIVITY, ORDER, PAYMENT, TELEMETRY, Domain
from eventweir.functions.business import (
    CARD_METHODS,
    has_action_type,
    has_metric_name,
    has_payment_status,
)
from eventweir.functions.columns import alias_columns, matching_condition_names
from eventweir.functions.json_values import (
    boolean_member,
    members,
    string_member,
    with_properties,
)
from eventweir.jobs import job
from eventweir.operators.frames import union_all
from eventweir.sources.archives import read_events


@dataclass(frozen=True)
class _PropertyExpectation:
    """Required property keys, with an optional event filter (`when`) and value check (`value_is_right`)."""

    keys: tuple[str, ...]
    when: Column | None = None
    value_is_right: Column | None = None


def _build_expectations() -> dict[Domain, list[_PropertyExpectation]]:
    fulfilment = col("fulfilment_type")
    method = col("payment_method")
    is_instant = string_member("delivery_mode").eqNullSafe("instant")
    anti_fraud_passed = boolean_member("anti_fraud_passed")
    anti_fraud_matches_status = anti_fraud_passed.eqNullSafe(
        ~has_payment_status("failed", "chargeback")
    )
    cart_actions = ("add_to_cart", "remove_from_cart", "purchase_complete")
    return {
        ACTIVITY: [
            _PropertyExpectation(("foreground", "scroll_depth_pct")),
            _PropertyExpectation(
                ("search_term", "results_count"), has_action_type("search")
            ),
            _PropertyExpectation(
                ("button_name",), has_action_type("click", "form_submit")
            ),
            _PropertyExpectation(
                ("video_id", "playback_position_sec"),
                has_action_type("video_play", "video_pause"),
            ),
            _PropertyExpectation(("sku", "quantity"), has_action_type(*cart_actions)),
        ],
        ORDER: [
            _PropertyExpectation(("estimated_delivery_hours", "is_expedited")),
            _PropertyExpectation(
                ("coupon_code",), col("channel").isin("web", "mobile_app")
            ),
            _PropertyExpectation(
                ("delivery_mode",), fulfilment == "digital", is_instant
            ),
            _PropertyExpectation(("pickup_store_id",), fulfilment == "pickup"),
        ],
        PAYMENT: [
            _PropertyExpectation(("latency_ms", "risk_score")),
            _PropertyExpectation(
                ("anti_fraud_passed",), value_is_right=anti_fraud_matches_status
            ),
            _PropertyExpectation(("pix_qr_dynamic",), method == "pix"),
            _PropertyExpectation(("tokenized_card",), method.isin(*CARD_METHODS)),
        ],
        TELEMETRY: [
            _PropertyExpectation(("foreground", "sdk_version", "sample_rate_pct")),
            _PropertyExpectation(
                ("carrier", "request_path"), has_metric_name("network_latency_ms")
            ),
            _PropertyExpectation(
                ("cold_start",), has_metric_name("app_launch_time_ms")
            ),
            _PropertyExpectation(
                ("error_domain",), has_metric_name("crash_count", "api_error_count")
            ),
        ],
    }


def _find_property_violations(
    events: DataFrame, domain: Domain, expectations: list[_PropertyExpectation]
) -> DataFrame:
    violation_conditions = {}
    for expectation in expectations:
        applies = lit(True) if expectation.when is None else expectation.when
        is_valid_value = (
            lit(True)
            if expectation.value_is_right is None
            else expectation.value_is_right
        )
        for key in expectation.keys:
            violation_conditions[key] = applies & ~(
                array_contains("present", key) & is_valid_value
            )
    parsed = with_properties(events).withColumn(
        "present", coalesce(map_keys(members()), array())
    )
    violations = parsed.select(
        "event_id",
        "present",
        explode(matching_condition_names(violation_conditions)).alias("key"),
    )
    problem = F.when(array_contains("present", col("key")), "wrong_value").otherwise(
        "missing"
    )
    return violations.select(
        lit(domain.name).alias("domain"),
        "event_id",
        *alias_columns(property_key=col("key"), problem=problem),
    )


@job
def property_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where an expected property is missing or has the wrong value."""
    return union_all(
        _find_property_violations(
            read_events(spark, data_dir, domain, spread=True), domain, expectations
        )
        for domain, expectations in _build_expectations().items()
    ).distinct()
