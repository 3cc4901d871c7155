"""Test that published messages round-trip through serialization and are partitioned and ordered per key."""

import datetime
import decimal
import json
import re
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventweir.domains import DOMAINS, ENVELOPE_FIELDS, MONEY, ORDER
from eventweir.jobs import get_all_jobs
from eventweir.operators.events import EVENT_ORDER
from eventweir.operators.frames import create_small_dataframe
from eventweir.plans.publishing.outbox import (
    MissingKeyError,
    publish_outbox_events,
    rejected_drafts,
    read_sent_drafts,
)
from eventweir.plans.publishing.republish import (
    archive_republish,
    read_sequenced_events,
)
from eventweir.plans.upkeep.backfill import deduplicate_deliveries
from eventweir.settings import ProducerSettings, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.messages import assign_partitions, kafka_sink_options, to_kafka
from eventweir.sources.tables import Table
from eventweir.sources.topics import RECORD_COLUMNS, from_kafka, kafka_source_options
from eventweir.sources.warehouse import Warehouse
from tests.helpers import (
    parse_utc,
    read_distinct_events,
    example,
    get_executed_plan,
    read_rows,
    make_record,
    collect_rows,
)
from tests.plain_json import parse_strict_object

TOPICS = {domain.event_type: domain.topic for domain in DOMAINS}
# Synthetic test data: values not representable as a double or in UTF-8, plus edge-case and malformed bodies.
EDGE_CASE_VALUES = (
    r'{"huge": 1e400, "tiny": -1e-400, "long": 1234567890123456789012345678901234567890123, "half": "a\ud83d",'
    r' "whole": "\ud83d\ude00\ude00", "text": ":1e5 \" 2 \\", "no escape": "\\ud83d"}'
)
EDGE_CASE_BODIES = [
    '{ "z": null, "a b": " x\\ty ", "event_id": "own", "n": [1.50, {"k": -2e3}], "é": "\\u00e9\\ud83d\\ude00" }',
    '{"big": 12345678901234567890.123456789}',
    EDGE_CASE_VALUES,
    f'{{"nested": [{EDGE_CASE_VALUES}, [2E+2]], "\\udc00": 1e0}}',
    *('{"a": 01e1}', "{1e1: 2}"),
    *("{}", "[]", "", '{"a":1} x', '{"a":1,"a":2}', None),
]


def format_wire_timestamp(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def assert_compact(json_text):
    assert not re.search(r"\s", re.sub(r'"([^"\\]|\\.)*"', "", json_text))
    assert not re.search(r"\\u(?!00[01]|d[89a-f])|\\ud[89ab]..\\ud[c-f]", json_text)


def assert_keyed_and_ordered(warehouse_path, num_partitions, order_column):
    """Assert that each key is in a single partition and ordered when that partition's files are read in name order."""
    partitions_by_key = defaultdict(set)
    order_values_by_key = defaultdict(list)
    for file in sorted(
        Path(warehouse_path).glob("topics/*/topic=*/partition_no=*/*.parquet")
    ):
        for message in pq.ParquetFile(file).read().to_pylist():
            key = (file.parents[1].name, message["message_key"])
            partitions_by_key[key].add(file.parent.name)
            order_values_by_key[key].append(message[order_column])
    assert set().union(*partitions_by_key.values()) == {
        f"partition_no={n}" for n in range(num_partitions)
    }
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert all(values == sorted(values) for values in order_values_by_key.values())
    return sum(map(len, order_values_by_key.values()))


def test_drafts_are_published_or_quarantined(spark, small, data, settings):
    drafts = read_rows(small, "outbox_drafts")
    base_draft = {
        "event_type": ORDER.event_type,
        "partition_key": "",
        "event_time": None,
        "trace_id": "",
    }
    for index, body in enumerate(EDGE_CASE_BODIES, start=1):
        drafts.append(
            {
                **base_draft,
                "draft_id": -index,
                "queued_at": parse_utc("2025-04-07T09:30:00.9"),
                "body": body,
            }
        )
    data.add("outbox_drafts", drafts)
    results = {
        row["draft_id"]: row
        for row in collect_rows(publish_outbox_events(spark, data.path, settings))
    }
    assert len(results) == len(drafts)
    generated_ids = []
    for draft in drafts:
        row, body = results[draft["draft_id"]], parse_strict_object(draft["body"])
        rejection_reasons = {
            "missing_key": draft["partition_key"] is None,
            "unknown_type": draft["event_type"] not in TOPICS,
            "bad_body": body is None,
        }
        assert row["outcome"] == next(
            (reason for reason, applies in rejection_reasons.items() if applies),
            "published",
        )
        if row["outcome"] != "published":
            assert set(list(row.values())[2:]) == {None}
            continue
        assert re.fullmatch(rf"{draft['event_type']}_[0-9a-f]{{32}}", row["event_id"])
        assert re.fullmatch(
            re.escape(draft["trace_id"] or "") or "trace_[0-9a-f]{32}", row["trace_id"]
        )
        generated_ids += (
            [row["event_id"]]
            if draft["trace_id"]
            else [row["event_id"], row["trace_id"]]
        )
        times = [
            format_wire_timestamp(draft["event_time"] or draft["queued_at"]),
            format_wire_timestamp(draft["queued_at"]),
        ]
        metadata = ["1.0.0", 1, "synthetic-event-generator"]
        envelope = [
            row["event_id"],
            draft["event_type"],
            *times,
            *metadata,
            draft["partition_key"],
            row["trace_id"],
        ]
        expected = [
            *zip(ENVELOPE_FIELDS, envelope),
            *[item for item in body.items() if item[0] not in ENVELOPE_FIELDS],
        ]
        assert list(parse_strict_object(row["message_value"]).items()) == expected
        assert (row["topic"], row["message_key"]) == (
            TOPICS[draft["event_type"]],
            draft["partition_key"],
        )
        assert [row["event_time"], row["ingestion_time"]] == times
        assert_compact(row["message_value"])
    assert len(set(generated_ids)) == len(generated_ids)
    rejected_df = (
        Warehouse(spark, settings.warehouse)
        .table("quarantine", "rejected_drafts")
        .read()
    )
    assert assert_keyed_and_ordered(
        settings.warehouse, 3, "queued_at"
    ) + rejected_df.count() == len(drafts)


def test_topics_producer_metadata_and_partitions_are_configurable(
    spark, small, settings
):
    producer = ProducerSettings(
        producer_version="2.0", schema_version=7, source_system="till", partitions=2
    )
    sent_df = publish_outbox_events(
        spark, small, replace(settings, order_topic="shop.orders"), producer
    )
    message = json.loads(sent_df.filter("topic = 'shop.orders'").first().message_value)
    assert [
        message[n] for n in ("producer_version", "schema_version", "source_system")
    ] == ["2.0", 7, "till"]
    assert_keyed_and_ordered(settings.warehouse, 2, "queued_at")


def test_strict_mode_sends_nothing_if_a_key_is_missing(spark, data, settings):
    draft = {
        "event_type": ORDER.event_type,
        "queued_at": parse_utc("2025-04-07"),
        "body": "{}",
    }
    data.add(
        "outbox_drafts",
        [{**draft, "draft_id": 1, "partition_key": "k"}, {**draft, "draft_id": 2}],
    )
    with pytest.raises(MissingKeyError):
        publish_outbox_events(spark, data.path, settings, strict=True)
    assert not Path(settings.warehouse).exists()


def test_incremental_publish_is_idempotent_and_ordered_with_batch_limits_and_retries(
    spark, small, data, settings, monkeypatch
):
    late_draft, *drafts = sorted(
        (d for d in read_rows(small, "outbox_drafts")),
        key=lambda d: (d["partition_key"] != "user_guest", d["queued_at"]),
    )
    late_draft = {**late_draft, "event_type": DOMAINS[0].event_type, "body": "{}"}
    original_append, failed_tables = Table.append, []

    def fail_second_append_once(table, *args):
        if table.current.number == 1 and not failed_tables:
            failed_tables.append(table)
            raise OSError("storage failure made up for the test")
        original_append(table, *args)

    monkeypatch.setattr(Table, "append", fail_second_append_once)
    batch_settings = replace(
        settings, max_records_per_batch=len(drafts) // 3, retries=1, retry_seconds=0
    )
    publish_outbox_events(
        spark,
        data.add("outbox_drafts", drafts[::2]).add("outbox_drafts", drafts[1::2]).path,
        batch_settings,
    )
    first_run_count = assert_keyed_and_ordered(settings.warehouse, 3, "queued_at")
    assert (
        failed_tables and len(list(Path(settings.warehouse, "topics").iterdir())) >= 3
    )
    data.add("outbox_drafts", [late_draft])
    for _ in range(2):
        publish_outbox_events(spark, data.path, batch_settings)

    warehouse = Warehouse(spark, settings.warehouse)
    sent_rows = sorted(
        collect_rows(read_sent_drafts(warehouse)), key=lambda row: row["key_sequence"]
    )
    processed_ids = [
        row["draft_id"]
        for row in sent_rows + collect_rows(rejected_drafts(warehouse).read())
    ]
    assert sorted(processed_ids) == sorted(
        draft["draft_id"] for draft in [late_draft, *drafts]
    )
    assert (
        len(sent_rows) == first_run_count + 1
        and sent_rows[-1]["draft_id"] == late_draft["draft_id"]
    )


@pytest.mark.parametrize("domain", DOMAINS[:3], ids=lambda domain: domain.name)
def test_silver_preserves_edge_case_values(spark, tiny, data, domain):
    amounts = {
        "1.00499999999999999e0": "1.00",
        "100.5e-2": "1.01",
        "1e-999999999": "0.00",
        f"0.004{'9' * 50}": "0.00",
        "1e400": None,
    }
    money_col = next(
        (name for name, data_type in domain.layout.items() if data_type == MONEY), None
    )
    template = {
        **example(tiny, domain),
        "event_properties": "PROPERTIES",
        "schema_version": "VERSION",
    }
    for offset, amount in enumerate(amounts):
        body = json.dumps(
            {
                **template,
                "event_id": f"{template['event_id']}{offset}",
                **({money_col: "AMOUNT"} if money_col else {}),
            }
        )
        body = (
            body.replace('"PROPERTIES"', EDGE_CASE_VALUES)
            .replace('"VERSION"', "0.2e1")
            .replace('"AMOUNT"', amount)
        )
        data.add(
            "topic_records", [make_record(offset, "2025-04-01", body, domain.topic)]
        )
    events = sorted(
        collect_rows(get_all_jobs()[domain.silver](spark, data.path)),
        key=lambda row: row["event_id"],
    )
    for event, rounded in zip(events, amounts.values(), strict=True):
        assert (
            parse_strict_object(event["event_properties"])
            == parse_strict_object(EDGE_CASE_VALUES)
            and event["schema_version"] == 2
        )
        assert not money_col or event[money_col] == (
            rounded and decimal.Decimal(rounded)
        )


def test_republish_preserves_edge_case_values(spark, tiny, data):
    data.add(
        ORDER.archive,
        [{**read_rows(tiny, ORDER.archive)[0], "event_properties": EDGE_CASE_VALUES}],
    )
    (message,) = collect_rows(archive_republish(spark, data.path))
    assert parse_strict_object(message["message_value"])[
        "event_properties"
    ] == parse_strict_object(EDGE_CASE_VALUES)
    assert_compact(message["message_value"])


def test_full_events_are_shuffled_once_for_backfill_and_twice_for_republish(
    spark, tiny
):
    assert (
        get_executed_plan(
            deduplicate_deliveries(read_events(spark, tiny, ORDER))
        ).count("Exchange")
        == 1
    )
    events_df, headers_df = read_sequenced_events(spark, tiny, Settings())
    plan = get_executed_plan(
        assign_partitions(
            events_df,
            EVENT_ORDER,
            3,
            headers_df,
            lambda df: df.selectExpr("*", "to_json(order)"),
        )
    )
    assert (
        plan.count("Exchange") == 2 and "ToJson" not in plan[plan.index("Exchange") :]
    )


def to_wire_format(row, nullable_paths, prefix=""):
    fields = {}
    for name, value in row.items():
        if name == "event_properties":
            value = parse_strict_object(value)
        elif isinstance(value, list):
            value = [
                to_wire_format(element, nullable_paths, f"{name}[].")
                for element in value
            ]
        elif isinstance(value, datetime.date):
            value = (
                format_wire_timestamp(value)
                if isinstance(value, datetime.datetime)
                else value.isoformat()
            )
        if value is not None or prefix + name in nullable_paths:
            fields[name] = value
    return fields


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_republished_messages_round_trip_to_source_events(
    spark, request, settings, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    messages = collect_rows(archive_republish(spark, data_dir, settings))
    messages_by_id = {row["event_id"]: row for row in messages}
    assert (
        assert_keyed_and_ordered(settings.warehouse, 3, "key_sequence")
        == len(messages)
        == len(messages_by_id)
    )
    for domain in DOMAINS:
        rules = [
            row
            for row in read_rows(data_dir, "contract_fields")
            if row["topic"] == domain.topic
        ]
        nullable_paths = {
            row["field_path"] for row in rules if "null" in row["json_types"]
        }
        sent_per_key = defaultdict(int)
        events = read_distinct_events(data_dir, domain.archive)
        for event in sorted(
            events, key=lambda e: (e["event_time"], e["ingestion_time"], e["event_id"])
        ):
            key, row = event["partition_key"], messages_by_id.pop(event["event_id"])
            sent_per_key[key] += 1
            assert (row["topic"], row["message_key"], row["key_sequence"]) == (
                domain.topic,
                key,
                sent_per_key[key],
            )
            parsed = parse_strict_object(row["message_value"])
            if "metric_value" in parsed:
                parsed["metric_value"] = float(parsed["metric_value"])
            assert list(parsed.items()) == list(
                to_wire_format(event, nullable_paths).items()
            )
            assert_compact(row["message_value"])
    assert not messages_by_id


def test_kafka_conversion_round_trip_preserves_bytes(spark):
    schema = "topic string, message_key string, message_value string, position int"
    sent_df = to_kafka(
        create_small_dataframe(
            spark, [("t", "ké", "2", 2), ("t", "ké", '{"é":1}', 1)], schema
        ),
        ["position"],
    )
    assert sent_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    received_df = from_kafka(
        sent_df.selectExpr("*", "0 AS partition", "5L AS offset", "now() AS timestamp")
    )
    assert tuple(received_df.columns) == RECORD_COLUMNS
    assert [(row.record_key, row.record_value) for row in received_df.collect()] == [
        ("ké", '{"é":1}'),
        ("ké", "2"),
    ]


def test_kafka_options():
    settings = Settings(kafka_servers="broker.example:9092", consumer_group="lakehouse")
    source = kafka_source_options(settings, settings.topics, tasks=64)
    assert source["subscribe"].split(",") == list(TOPICS.values())
    assert (source["startingOffsets"], source["kafka.group.id"]) == (
        "earliest",
        "lakehouse",
    )
    by_time = kafka_source_options(
        replace(settings, start_time="1970-01-01T00:00:01.0005"),
        settings.topics,
        tasks=1,
    )
    assert by_time["startingTimestamp"] == "1001" and "startingOffsets" not in by_time
    offsets = {ORDER.topic: {"0": 7, "1": -2}}
    by_offsets = kafka_source_options(
        replace(settings, start_offsets={**offsets, "other": {}}),
        settings.topics,
        tasks=1,
    )
    assert json.loads(by_offsets["startingOffsets"]) == offsets
    sink = kafka_sink_options(settings, ProducerSettings(linger_ms=25))
    assert (
        sink["kafka.acks"],
        sink["kafka.linger.ms"],
        sink["kafka.compression.type"],
    ) == ("all", "25", "lz4")
    assert (
        source["kafka.bootstrap.servers"]
        == sink["kafka.bootstrap.servers"]
        == "broker.example:9092"
    )
