"""Settings for jobs that read topics or write tables. Values are validated before any work starts."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from eventweir.domains import ACTIVITY, DOMAINS, ORDER, PAYMENT, TELEMETRY, Domain
from eventweir.functions.times import parse_iso_instant

# Topic -> partition number (as a string) -> offset. May cover a subset of topics and partitions.
Offsets = Mapping[str, Mapping[str, int]]


def _option(default: Any, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


def require_at_least(minimum: float, **values: float) -> None:
    """Raise ValueError for the first of the named values that is below `minimum`."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class Settings:
    """Output location, topic and streaming settings for a job."""

    warehouse: str = _option(
        "", "folder of the tables; without it they last as long as Spark runs"
    )
    kafka_servers: str = _option("", "Kafka brokers to use instead of files")
    consumer_group: str = _option(
        "", "Kafka consumer group, where the brokers demand a known one"
    )
    activity_topic: str = _option(ACTIVITY.topic, "topic of user activity events")
    order_topic: str = _option(ORDER.topic, "topic of order events")
    payment_topic: str = _option(PAYMENT.topic, "topic of payment events")
    telemetry_topic: str = _option(TELEMETRY.topic, "topic of device telemetry events")
    start_time: str = _option(
        "", "read each partition from its first record at or after this ISO instant"
    )
    start_offsets: Offsets | None = _option(
        None, 'read from these offsets: {"topic": {"partition": offset}}'
    )
    added_members: str = _option(
        "", "optional text members, with commas between, that all contracts have gained"
    )
    max_contract_fields: int = _option(
        10_000, "most rows of contract_fields, all of which become part of the plan"
    )
    keep_running: bool = _option(
        False, "wait for new input instead of stopping when caught up"
    )
    trigger_seconds: int = _option(
        30, "time between batches, each of which saves its progress"
    )
    max_files_per_batch: int = _option(50_000, "intake limit of a file source")
    max_records_per_batch: int = _option(
        5_000_000, "intake limit of Kafka, and of streams that sort their input"
    )
    watermark_seconds: int = _option(5, "disorder allowed where a job uses a watermark")
    retries: int = _option(3, "restarts of a stream that fails without making progress")
    retry_seconds: float = _option(10.0, "pause before a restart")
    compact_every: int = _option(
        100, "batches between compactions of a stream's tables"
    )
    record_health: bool = _option(False, "store the progress figures of every batch")

    def __post_init__(self) -> None:
        require_at_least(
            1,
            trigger_seconds=self.trigger_seconds,
            max_files_per_batch=self.max_files_per_batch,
            max_records_per_batch=self.max_records_per_batch,
            compact_every=self.compact_every,
            max_contract_fields=self.max_contract_fields,
        )
        require_at_least(
            0,
            watermark_seconds=self.watermark_seconds,
            retries=self.retries,
            retry_seconds=self.retry_seconds,
        )
        if len({topic for topic in self.topics if topic.strip()}) != len(DOMAINS):
            raise ValueError(
                f"every domain needs a topic of its own, got {self.topics}"
            )
        if self.start_time:
            parse_iso_instant(self.start_time)
            if self.start_offsets is not None:
                raise ValueError("give either start_time or start_offsets")
        existing_fields = {name for domain in DOMAINS for name in domain.layout}
        if not all(
            name.isidentifier() and name not in existing_fields
            for name in self.added_names
        ):
            raise ValueError(
                f"added_members must be new and plain names, got {self.added_members}"
            )

    @property
    def added_names(self) -> list[str]:
        return list(dict.fromkeys(self.added_members.replace(",", " ").split()))

    def topic(self, domain: Domain) -> str:
        return getattr(self, f"{domain.name}_topic")

    @property
    def topics(self) -> list[str]:
        return [self.topic(domain) for domain in DOMAINS]

    @property
    def watermark_delay(self) -> str:
        return f"{self.watermark_seconds} seconds"


@dataclass(frozen=True)
class ProducerSettings:
    """Envelope metadata, partitioning and Kafka producer settings for published messages."""

    producer_version: str = _option("1.0.0", "producer_version of new envelopes")
    schema_version: int = _option(1, "schema_version of new envelopes")
    source_system: str = _option(
        "synthetic-event-generator", "source_system of new envelopes"
    )
    partitions: int = _option(3, "partitions per topic when messages go to files")
    client_id: str = _option("eventweir", "Kafka client id")
    acks: str = _option("all", "replicas that must confirm a Kafka write")
    linger_ms: int = _option(10, "time that the Kafka client waits to fill a batch")
    batch_bytes: int = _option(32768, "size of a Kafka batch")
    compression: str = _option("lz4", "compression of Kafka batches")

    def __post_init__(self) -> None:
        require_at_least(
            1,
            schema_version=self.schema_version,
            partitions=self.partitions,
            batch_bytes=self.batch_bytes,
        )
        require_at_least(0, linger_ms=self.linger_ms)
        if not (self.producer_version.strip() and self.source_system.strip()):
            raise ValueError("producer_version and source_system must not be blank")


@dataclass(frozen=True)
class DateRange:
    """Inclusive UTC date range for a daily report. Metrics for these dates match those of an unfiltered run."""

    first_date: str = _option(
        "", "first date to report, as YYYY-MM-DD; by default all history"
    )
    last_date: str = _option("", "last date to report")

    def __post_init__(self) -> None:
        bounds = [date for date in (self.first_date, self.last_date) if date]
        if bounds != sorted(
            datetime.date.fromisoformat(date).isoformat() for date in bounds
        ):
            raise ValueError(
                f"dates are written YYYY-MM-DD, the first not after the last, got {bounds}"
            )

    def __contains__(self, date: str) -> bool:
        return (self.first_date or date) <= date <= (self.last_date or date)

    def with_days_before(self, days: int) -> DateRange:
        if not self.first_date:
            return self
        return replace(
            self,
            first_date=str(
                datetime.date.fromisoformat(self.first_date) - datetime.timedelta(days)
            ),
        )


ALL_DATES = DateRange()
DEFAULT_SETTINGS = Settings()
DEFAULT_PRODUCER_SETTINGS = ProducerSettings()
