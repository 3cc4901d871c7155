"""The four e-commerce event domains, with their topics, keys and declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Maps field names, in wire order, to a Spark type or, for an array of structs, to the
# field types of its elements.
FieldTypes = Mapping[str, "str | Layout"]

ENVELOPE_FIELDS: FieldTypes = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "timestamp",
    "ingestion_time": "timestamp",
    "producer_version": "string",
    "schema_version": "int",
    "source_system": "string",
    "partition_key": "string",
    "trace_id": "string",
}


def to_spark_type(field_type: str | FieldTypes) -> str:
    """Return the Spark type string for a single field."""
    return (
        field_type
        if isinstance(field_type, str)
        else f"array<{to_struct_type(field_type)}>"
    )


def to_struct_type(fields: FieldTypes) -> str:
    return f"struct<{to_schema_ddl(fields)}>"


def to_schema_ddl(fields: FieldTypes) -> str:
    return ", ".join(
        f"{name} {to_spark_type(field_type)}" for name, field_type in fields.items()
    )


@dataclass(frozen=True, eq=False)
class Domain:
    """An event domain. `key` names the field that `partition_key` should equal; `silver` names its silver table."""

    name: str
    subject: str
    event_type: str
    key: str
    silver: str
    body: FieldTypes

    @property
    def topic(self) -> str:
        return f"events.{self.subject}.v1"

    @property
    def archive(self) -> str:
        return f"{self.name}_events"

    @property
    def layout(self) -> FieldTypes:
        return {**ENVELOPE_FIELDS, **self.body, "event_properties": "string"}

    def with_members(self, names: Sequence[str]) -> Domain:
        """Return a copy of the domain with the given string fields added to its schema."""
        return replace(self, body={**self.body, **dict.fromkeys(names, "string")})


ACTIVITY = Domain(
    name="activity",
    subject="user_activity",
    event_type="user_activity",
    key="user_id",
    silver="silver_user_activity",
    body={
        "user_id": "string",
        "session_id": "string",
        "action_type": "string",
        "channel": "string",
        "platform": "string",
        "device_type": "string",
        "page": "string",
        "referrer": "string",
        "campaign_id": "string",
        "region": "string",
        "country_code": "string",
        "language": "string",
        "is_authenticated": "boolean",
        "experiment_assignments": {"experiment_id": "string", "variant": "string"},
    },
)

ORDER = Domain(
    name="order",
    subject="orders",
    event_type="order_event",
    key="order_id",
    silver="silver_orders",
    body={
        "order_id": "string",
        "parent_order_id": "string",
        "user_id": "string",
        "merchant_id": "string",
        "order_status": "string",
        "order_currency": "string",
        "order_amount": MONEY,
        "discount_amount": MONEY,
        "shipping_amount": MONEY,
        "tax_amount": MONEY,
        "net_amount": MONEY,
        "item_count": "int",
        "payment_required": "boolean",
        "payment_status": "string",
        "channel": "string",
        "platform": "string",
        "region": "string",
        "country_code": "string",
        "fulfilment_type": "string",
        "payment_method": "string",
        "customer_tier": "string",
        "items": {
            "item_id": "string",
            "sku": "string",
            "product_name": "string",
            "category": "string",
            "quantity": "int",
            "unit_price": MONEY,
            "discount_amount": MONEY,
        },
    },
)

PAYMENT = Domain(
    name="payment",
    subject="payments",
    event_type="payment_event",
    key="order_id",
    silver="silver_payments",
    body={
        "payment_id": "string",
        "parent_payment_id": "string",
        "order_id": "string",
        "user_id": "string",
        "merchant_id": "string",
        "payment_status": "string",
        "payment_method": "string",
        "payment_provider": "string",
        "payment_amount": MONEY,
        "currency": "string",
        "authorised_amount": MONEY,
        "captured_amount": MONEY,
        "refunded_amount": MONEY,
        "is_refund": "boolean",
        "failure_reason": "string",
        "payment_attempt": "int",
        "installments": "int",
        "channel": "string",
        "platform": "string",
        "region": "string",
        "country_code": "string",
        "card_brand": "string",
        "gateway_transaction_id": "string",
        "settlement_date": "date",
    },
)

TELEMETRY = Domain(
    name="telemetry",
    subject="device_telemetry",
    event_type="device_telemetry",
    key="device_id",
    silver="silver_device_metrics",
    body={
        "device_id": "string",
        "user_id": "string",
        "session_id": "string",
        "metric_name": "string",
        "metric_type": "string",
        "metric_value": "double",
        "metric_unit": "string",
        "platform": "string",
        "device_type": "string",
        "manufacturer": "string",
        "model": "string",
        "app_version": "string",
        "os_name": "string",
        "os_version": "string",
        "network_type": "string",
        "region": "string",
        "country_code": "string",
        "severity": "string",
        "threshold_breached": "boolean",
    },
)

DOMAINS = (ACTIVITY, ORDER, PAYMENT, TELEMETRY)
