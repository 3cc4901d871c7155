"""Streams produce the same rows regardless of batch boundaries and failure points."""

import json
import random
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventweir.domains import ACTIVITY, DOMAINS, ORDER, PAYMENT
from eventweir.jobs import get_all_jobs, load_sql_definition
from eventweir.sources.files import Folder
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.bronze import bronze_ingest_stream
from eventweir.streaming.closing_windows import (
    live_order_metrics_stream,
    watermarked_window_stream,
)
from eventweir.streaming.gate import contract_gate_stream
from eventweir.streaming.gold import gold_order_metrics_5m, gold_payment_success_rate
from eventweir.streaming.layers import layers_end_to_end
from eventweir.streaming.live import stream_health_metrics
from eventweir.streaming.payment_deadlines import order_payment_stream_join
from eventweir.streaming.progress import HealthRecorder, read_stream_progress
from eventweir.streaming.topic_log import topic_log_stream
from tests.helpers import (
    APPENDABLE_TABLES,
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    read_distinct_events,
    example,
    read_rows,
    make_record,
    collect_rows,
)

JOBS = get_all_jobs()
# These streams depend on input order: closed windows and start positions carry over to later runs.
ORDERED_STREAMS = (
    "watermarked_window_stream",
    "live_order_metrics_stream",
    "topic_replay_from_point",
)
ORDER_INDEPENDENT_STREAMS = sorted(
    name
    for name, job in JOBS.items()
    if ".streaming." in job.__module__
    and load_sql_definition(job)
    and name not in ORDERED_STREAMS
)


def event(domain, name, event_ts, ingestion_ts=None, **fields):
    timestamps = {
        "event_time": parse_utc(event_ts),
        "ingestion_time": parse_utc(ingestion_ts or event_ts),
    }
    return {"event_id": name, "event_type": domain.event_type, **timestamps, **fields}


@pytest.fixture(scope="module")
def failing_writes():
    """For each table under an `unreliable` folder, raise once before its second commit and once after its third."""
    original_publish = Folder.publish_text
    failed_writes = set()

    def flaky_publish(folder, name, text):
        should_fail = "/unreliable/" in folder.path and name in ("2.json", "3.json")
        if not should_fail or (folder.path, name) in failed_writes:
            return original_publish(folder, name, text)
        failed_writes.add((folder.path, name))
        if name == "3.json":
            original_publish(folder, name, text)
        raise OSError("storage failure made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", flaky_publish)
        yield


@pytest.mark.parametrize(
    "name", ["live_order_metrics_stream", "active_users_approx_stream"]
)
def test_state_survives_failed_writes(
    spark, tiny, data, settings, tmp_path, failing_writes, name
):
    for table in (ORDER.archive, ACTIVITY.archive):
        rows = sorted(read_rows(tiny, table), key=lambda row: row["ingestion_time"])
        for part in range(3):
            data.add(table, rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3])
    warehouse = str(tmp_path / "unreliable" / name)
    flaky_settings = replace(
        settings,
        warehouse=warehouse,
        max_records_per_batch=60,
        retries=9,
        retry_seconds=0,
    )
    actual, expected = (
        collect_rows(JOBS[name](spark, data.path, job_settings))
        for job_settings in (flaky_settings, settings)
    )
    assert_same_rows(actual, expected)


def test_stream_fails_after_exhausting_retries(spark, tiny, settings, monkeypatch):
    attempts = []

    def fail_publish(*_):
        attempts.append(1)
        raise OSError("storage failure made up for the test")

    monkeypatch.setattr(Folder, "publish_text", fail_publish)
    with pytest.raises(StreamingQueryException):
        gold_payment_success_rate(
            spark, tiny, replace(settings, retries=2, retry_seconds=0)
        )
    assert len(attempts) == 3


def test_long_running_stream_ingests_new_files(spark, tiny, data, settings):
    session, results = spark.newSession(), []
    job_settings = replace(settings, keep_running=True, trigger_seconds=1)
    thread = threading.Thread(
        target=lambda: results.append(
            topic_log_stream(session, data.path, job_settings)
        )
    )
    thread.start()
    while thread.is_alive() and not session.streams.active:
        thread.join(0.1)
    (query,) = session.streams.active
    data.add("topic_records", read_rows(tiny, "topic_records"))
    while query.isActive and not any(
        progress.numInputRows for progress in query.recentProgress
    ):
        query.processAllAvailable()
    query.stop()
    thread.join()
    assert_matches_sql(results[0], topic_log_stream, tiny)


def test_topics_are_configurable(spark, data, settings):
    data.add(
        "topic_records",
        [
            make_record(1, "2025-04-01", "{}", "shop.orders"),
            make_record(2, "2025-04-01", "{}"),
        ],
    )
    log_df = topic_log_stream(
        spark, data.path, replace(settings, order_topic="shop.orders")
    )
    assert [(row.topic, row.log_line) for row in log_df.collect()] == [
        ("shop.orders", "EVENT_RECEIVED: {}")
    ]


def test_dead_letters_keep_raw_payload_and_validation_can_be_disabled(
    spark, data, settings
):
    data.add("topic_records", [make_record(1, "2025-04-01", "{cut")])
    contract_gate_stream(spark, data.path, settings)
    (dead_letter,) = (
        Warehouse(spark, settings.warehouse)
        .table("quarantine", "dead_letters")
        .read()
        .collect()
    )
    assert (
        dead_letter.record_offset,
        dead_letter.record_value,
        dead_letter.faults,
    ) == (1, "{cut", [("$", "$", "malformed")])
    assert (
        contract_gate_stream(spark, data.path, validate=False).first().destination
        == "accepted"
    )


def test_duplicate_with_earlier_record_time_replaces_event_in_silver_and_gold(
    spark, tiny, data, settings
):
    def make_order_json(event_ts):
        return json.dumps({**example(tiny, ORDER), "event_time": event_ts})

    data.add(
        "topic_records",
        [make_record(1, "2025-04-02T10:00", make_order_json("2025-04-02T10:00:00Z"))],
    )
    data.add(
        "topic_records",
        [make_record(2, "2025-04-01T10:00", make_order_json("2025-04-01T10:00:00Z"))],
    )
    data.add(
        "topic_records",
        [make_record(3, "2025-04-03T10:00", make_order_json("2025-04-03T10:00:00Z"))],
    )
    windows = collect_rows(layers_end_to_end(spark, data.path, settings))
    assert [(row["window_start"], row["event_count"]) for row in windows] == [
        (parse_utc("2025-04-01T10:00"), 1)
    ]


def test_silver_and_gold_are_built_and_rebuilt_from_bronze_alone(
    spark, tiny, data, settings
):
    bronze_ingest_stream(spark, tiny, settings)
    assert_matches_sql(
        layers_end_to_end(spark, tiny, settings), layers_end_to_end, tiny
    )
    assert_matches_sql(
        layers_end_to_end(spark, data.path, settings, rebuild=True),
        layers_end_to_end,
        tiny,
    )
    assert {"bronze", "silver", "gold", "quarantine"} < {
        p.name for p in Path(settings.warehouse).iterdir()
    }
    with pytest.raises(StreamingQueryException, match="use another warehouse"):
        gold_order_metrics_5m(spark, tiny, settings)


def test_closed_windows_are_immutable_regardless_of_batch_boundaries(
    spark, data, settings
):
    """Use few distinct ingestion times so that batch boundaries split events that arrived together."""
    rng = random.Random(8)
    events = []
    for i in range(240):
        minute = rng.randrange(12, 50, 4)
        event_ts = f"2025-03-04T09:{minute - rng.randrange(12):02d}:{rng.choice(['00', '04', '05', '59'])}"
        fields = {
            "user_id": f"user{rng.randrange(9)}",
            "region": rng.choice(["south", "South"]),
        }
        events.append(
            event(
                ACTIVITY, f"event{i}", event_ts, f"2025-03-04T09:{minute}:00", **fields
            )
        )
    events.sort(key=lambda row: row["ingestion_time"])
    previously_closed = set()
    for start in range(0, 240, 60):
        data.add(ACTIVITY.archive, events[max(start - 5, 0) : start + 60])
        result = watermarked_window_stream(spark, data.path, settings)
        assert_matches_sql(result, watermarked_window_stream, data.path)
        closed = (
            Warehouse(spark, settings.warehouse)
            .table("gold", "gold_closed_activity_windows")
            .read()
            .collect()
        )
        assert previously_closed <= set(closed) and len(
            {(row.window_start, row.region) for row in closed}
        ) == len(closed)
        previously_closed = set(closed)
    assert previously_closed

    dropped_count = sum(row.dropped_events for row in result.collect())
    data.add(
        ACTIVITY.archive,
        [
            {
                **events[0],
                "event_id": "straggler",
                "ingestion_time": parse_utc("2025-03-04T10:00"),
            }
        ],
    )
    longer_watermark_df = watermarked_window_stream(
        spark, data.path, replace(settings, watermark_seconds=7200)
    )
    assert (
        sum(row.dropped_events for row in longer_watermark_df.collect())
        == dropped_count + 1
    )


def test_order_outcome_transitions_from_waiting_to_timed_out_to_paid(
    spark, data, settings
):
    def ingest_and_get_outcome(*payments):
        data.add(PAYMENT.archive, payments)
        (row,) = order_payment_stream_join(
            spark, data.path, replace(settings, max_files_per_batch=9)
        ).collect()
        return row.outcome, row.seconds_to_capture

    def make_payment(name, event_ts, status):
        return event(
            PAYMENT,
            name,
            event_ts,
            order_id="o1",
            payment_id=name,
            payment_status=status,
        )

    new_order = {"order_id": "o1", "order_status": "created", "payment_required": True}
    data.add(ORDER.archive, [event(ORDER, "e1", "2025-03-04T23:55:00", **new_order)])
    assert ingest_and_get_outcome(
        make_payment("p1", "2025-03-05T00:10:00", "pending")
    ) == ("waiting", None)
    assert ingest_and_get_outcome(
        make_payment("p2", "2025-03-05T00:10:01", "pending")
    ) == ("timed_out", None)
    assert ingest_and_get_outcome(
        make_payment("p3", "2025-03-05T00:10:00", "captured")
    ) == ("paid", 900)


@pytest.mark.parametrize("job", [watermarked_window_stream, live_order_metrics_stream])
def test_backlog_is_committed_incrementally_without_changing_results(
    spark, odd, data, settings, job
):
    domain, name = (
        (ORDER, "gold_live_order_metrics")
        if job is live_order_metrics_stream
        else (ACTIVITY, "gold_closed_activity_windows")
    )
    for part in range(4):
        data.add(domain.archive, read_rows(odd, domain.archive)[part::4])
    event_count = len(read_distinct_events(odd, domain.archive))
    job_settings = replace(
        settings, max_records_per_batch=event_count // 3, record_health=True
    )
    assert_matches_sql(job(spark, data.path, job_settings), job, odd)

    warehouse = Warehouse(spark, settings.warehouse)
    ledger = warehouse.table("ledgers", f"{name}_events")
    late_events = warehouse.table("quarantine", f"late_{domain.name}_events")
    assert ledger.current.number >= 3
    assert (
        ledger.read().filter("accepted").count() + late_events.read().count()
        == event_count
    )
    (health,) = read_stream_progress(warehouse).collect()
    assert (health.input_rows, health.state_rows) == (
        len(read_rows(odd, domain.archive)),
        event_count,
    )
    assert (
        health.late_rows_dropped == late_events.read().count() > 0
        and health.watermark_time
        and health.state_bytes
    )


STREAM_INPUTS = {
    "topic_log_stream": ["topic_records"],
    "contract_gate_stream": ["topic_records"],
    "layers_end_to_end": ["topic_records"],
    "stream_health_metrics": ["topic_records"],
    "publish_outbox_events": ["outbox_drafts"],
    "active_users_approx_stream": [ACTIVITY.archive],
    "gold_user_activity_metrics": [ACTIVITY.archive],
    "silver_user_sessions": [ACTIVITY.archive],
    "order_payment_stream_join": [ORDER.archive, PAYMENT.archive],
    "dedup_events_stream": [domain.archive for domain in DOMAINS],
}


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_health_metrics_cover_every_batch_and_input_row(
    spark, tiny, data, settings, run_ahead, name
):
    for table in APPENDABLE_TABLES:
        for part in range(3):
            data.add(table, read_rows(tiny, table)[part::3])

    def check(name):
        session = spark.newSession()
        job_settings = replace(
            settings, warehouse=f"{settings.warehouse}/{name}", record_health=True
        )
        session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
        JOBS[name](session, data.path, job_settings)
        health = collect_rows(
            read_stream_progress(Warehouse(session, job_settings.warehouse))
        )
        assert sorted(row["batch_no"] for row in health) == list(range(len(health)))
        input_rows = [
            row for table in STREAM_INPUTS[name] for row in read_rows(tiny, table)
        ]
        if name in ("topic_log_stream", "layers_end_to_end"):
            input_rows = [
                row for row in input_rows if row["topic"] in job_settings.topics
            ]
        assert sum(row["input_rows"] for row in health) == len(input_rows)
        is_stateless = name in (
            "topic_log_stream",
            "contract_gate_stream",
            "publish_outbox_events",
        )
        assert (
            any(row["state_rows"] and row["state_bytes"] for row in health)
            != is_stateless
        )

    run_ahead(check)


def test_health_metrics_count_each_record_dropped_by_watermark(spark, data, settings):
    for batch_no, times in enumerate(
        [["12:00:05"], ["12:20:00"], ["12:21:00"], ["12:04:58", "12:04:59", "12:21:30"]]
    ):
        data.add(
            "topic_records",
            [
                make_record(10 * batch_no + n, f"2025-04-01T{time}", "{}")
                for n, time in enumerate(times)
            ],
        )
    health = stream_health_metrics(spark, data.path, settings)
    assert tuple(health.groupBy().sum("input_rows", "late_rows_dropped").first()) == (
        6,
        2,
    )


def test_missing_progress_event_fails_the_run(spark, data, settings, monkeypatch):
    original_on_progress = HealthRecorder.onQueryProgress
    monkeypatch.setattr(
        HealthRecorder,
        "onQueryProgress",
        lambda self, event: event.progress.batchId == 1
        or original_on_progress(self, event),
    )
    for offset in range(2):
        data.add("topic_records", [make_record(offset, "2025-04-01", "{}")])
    with pytest.raises(RuntimeError, match="missing"):
        topic_log_stream(spark, data.path, replace(settings, record_health=True))
