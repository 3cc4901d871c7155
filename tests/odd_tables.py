"""Build edge-case variants of the sample tables with hot keys, duplicates, ties, nulls and multiple files."""

import datetime
import random

from eventweir.domains import DOMAINS
from tests.helpers import DataFolder, parse_utc, read_distinct_events, read_rows

_ID_COLUMNS = (
    "user_id",
    "session_id",
    "order_id",
    "merchant_id",
    "device_id",
    "partition_key",
    "trace_id",
)
_EDGE_CASE_PROPERTIES = (
    None,
    "",
    "{}",
    '{"sku": "sku_1000", "scroll_depth_pct": "5", "latency_ms": null, "a.b": 1.0, "cold_start": 1}',
    '{"search_term": "  ÁGUA   Fria ", "results_count": 0.0, "estimated_delivery_hours": 1e2}',
    '{"scroll_depth_pct": 5',
)
_EDGE_CASE_PAGES = ("/", "//Offers/", "search?q=a/b", "/?x", "#top", "/ÁB/c", " /x")
_BOUNDARY_OFFSETS_SECONDS = (
    0,
    0,
    5,
    300,
    305,
    600,
    900,
    3600,
    24 * 3600,
    72 * 3600,
    168 * 3600,
    28 * 24 * 3600,
)
_SIGNIFICANT_COLUMN_VALUES = {
    "activity": {
        "action_type": [
            "page_view",
            "search",
            "add_to_cart",
            "checkout_start",
            "purchase_complete",
        ],
        "event_properties": ['{"sku": "s", "search_term": "t", "results_count": 0}']
        * 3,
    },
    "order": {
        "order_status": ["created", "created", "delivered"],
        "items": [
            [
                {"item_id": "i", "sku": sku, "quantity": 1, "unit_price": 2}
                for sku in "sst"
            ],
            [],
        ],
    },
    "payment": {"payment_status": ["initiated", "captured", "failed"]},
    "telemetry": {
        "metric_name": ["cpu_usage_pct"] * 4,
        "metric_value": [80.0, 80.0, 80.0, 92.0],
    },
}


def write_edge_case_tables(path, sample_dir):
    rng = random.Random(7)
    folder = DataFolder(path, sample_dir)
    rules = read_rows(sample_dir, "contract_fields")
    for domain in DOMAINS:
        optional_fields = {
            r["field_path"]
            for r in rules
            if r["topic"] == domain.topic and not r["is_required"]
        }
        events = [
            _mutate_event(event, optional_fields, rng)
            for event in read_distinct_events(sample_dir, domain.archive)
        ]
        for column in ("order_id", "payment_id"):
            for event in rng.sample(events, len(events) // 2):
                if f"parent_{column}" in event:
                    event[f"parent_{column}"] = rng.choice(
                        [*rng.sample(events, 9), {column: "gone"}]
                    )[column]
        duplicates = rng.sample(events, 20) + [rng.choice(events)] * (len(events) // 2)
        _add_shuffled(folder, domain.archive, events + duplicates, rng)
    for table, nullable_columns in {
        "topic_records": ("record_key", "record_value"),
        "outbox_drafts": ("partition_key", "event_time", "trace_id", "body"),
        "consumer_positions": ("next_offset",),
    }.items():
        rows = read_rows(sample_dir, table)
        for row in rng.sample(rows, len(rows) // 8):
            row[rng.choice(nullable_columns)] = None
        _add_shuffled(folder, table, rows, rng)
    return folder.path


def write_sparse_tables(path, sample_dir, seed, size):
    """Write about `size` rows per table, with low-cardinality IDs and timestamps on the jobs' time boundaries."""
    rng = random.Random(seed)
    folder = DataFolder(path, sample_dir)

    def sample_timestamp(start, offsets_seconds):
        return start + datetime.timedelta(
            seconds=rng.choice(offsets_seconds) + rng.choice([0, 0, 0, 1e-6, -1e-6])
        )

    for domain in DOMAINS:
        events = rng.sample(
            read_distinct_events(sample_dir, domain.archive),
            rng.randint(size // 2, size),
        )
        for event in events:
            event["event_time"] = sample_timestamp(
                parse_utc("2025-03-09T23:55:00"), _BOUNDARY_OFFSETS_SECONDS
            )
            event["ingestion_time"] = sample_timestamp(
                event["event_time"], [0, 0, 5, -5, 300, 305, 86400]
            )
            for column in event.keys() & {
                *_ID_COLUMNS,
                "payment_id",
                "parent_payment_id",
                "parent_order_id",
            }:
                event[column] = random.Random(
                    f"{seed} {event['event_id']} {column}"
                ).choice("aaabbcd")
            for column, values in _SIGNIFICANT_COLUMN_VALUES.get(
                domain.name, {}
            ).items():
                event[column] = rng.choice([*values, event[column]])
        if domain.name == "order":
            events[0]["event_time"] += datetime.timedelta(40)
        folder.add(domain.archive, events + events[:2])
    for table in ("topic_records", "outbox_drafts", "consumer_positions"):
        rows = read_rows(sample_dir, table)
        folder.add(table, rng.sample(rows, min(size, len(rows))))
    return folder.path


def _mutate_event(event, optional_fields, rng):
    for column in event:
        if column in optional_fields and rng.random() < 0.15:
            event[column] = None
    if rng.random() < 1 / 3:
        event.update({column: "hot" for column in _ID_COLUMNS if column in event})
    if rng.random() < 0.2:
        event["event_properties"] = rng.choice(_EDGE_CASE_PROPERTIES)
    if "page" in event and rng.random() < 0.1:
        event["page"] = rng.choice(_EDGE_CASE_PAGES)
    for column in ("event_time", "ingestion_time"):
        if rng.random() < 0.3:
            event[column] = event[column].replace(minute=0, second=0, microsecond=0)
        elif rng.random() < 0.2:
            event[column] += datetime.timedelta(microseconds=rng.randrange(10**6))
    return event


def _add_shuffled(folder, table, rows, rng):
    rng.shuffle(rows)
    for file_index in range(3):
        folder.add(table, rows[file_index::3])
