"""Tests for reports, catalog names, replays, redrives and scoring on a persistent warehouse."""

import json
from collections import Counter

import pytest
from eventweir.domains import ORDER, PAYMENT
from eventweir.jobs import get_all_jobs
from eventweir.operators.maintenance import compact, find_unreferenced_paths
from eventweir.plans.learning.models import list_model_versions
from eventweir.plans.reporting.catalog import warehouse_catalog
from eventweir.plans.upkeep.redrive import dead_letter_redrive
from eventweir.settings import DateRange
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.bronze import bronze_ingest_stream, bronze_table
from eventweir.streaming.layers import layers_end_to_end
from eventweir.streaming.replay import topic_replay_from_point
from eventweir.streaming.scoring import START_RISK_MODEL, payment_scoring_stream
from eventweir.streaming.topic_log import topic_log_stream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    example,
    get_executed_plan,
    read_rows,
    make_record,
    collect_rows,
)

JOBS = get_all_jobs()


@pytest.mark.parametrize("name", ["page_section_traffic", "rolling_active_users"])
def test_date_range_is_pushed_down_to_scan(spark, tiny, name):
    assert "GreaterThanOrEqual(event_time" in get_executed_plan(
        JOBS[name](spark, tiny, DateRange("2025-03-18", "2025-03-18"))
    )


def test_unreferenced_paths_exclude_files_needed_by_lagging_silver(
    spark, tiny, data, settings
):
    records = read_rows(tiny, "topic_records")
    layers_end_to_end(spark, data.add("topic_records", records[::3]).path, settings)
    bronze_ingest_stream(
        spark,
        data.add("topic_records", records[1::3])
        .add("topic_records", records[2::3])
        .path,
        settings,
    )
    warehouse = Warehouse(spark, settings.warehouse)
    bronze = bronze_table(warehouse, ORDER)
    compact(bronze)
    backlog_files = bronze.changes(
        warehouse.table("silver", ORDER.silver).mark(bronze.name)
    ).inputFiles()

    def find_unreferenced_backlog_paths():
        return [
            path
            for path in find_unreferenced_paths(bronze, keep_versions=1)
            if any(path in file for file in backlog_files)
        ]

    assert backlog_files and not find_unreferenced_backlog_paths()
    assert_matches_sql(
        layers_end_to_end(spark, data.path, settings), layers_end_to_end, tiny
    )
    assert find_unreferenced_backlog_paths()


def test_redrive_recovers_from_interruption_and_is_idempotent(
    spark, tiny, data, settings, monkeypatch
):
    def make_order_record(offset, id_char, **fields):
        payload = {
            **example(tiny, ORDER),
            "event_id": f"order_event_{id_char * 32}",
            **fields,
        }
        return make_record(offset, f"2025-04-01T10:{offset:02d}", json.dumps(payload))

    records = [
        make_order_record(1, "a", tenant="t1"),
        make_order_record(2, "a"),
        make_order_record(3, "b", tenant="t\N{EURO SIGN}"),
        make_order_record(4, "b", tenant=None),
    ]
    data.add(
        "topic_records",
        [
            *records,
            make_order_record(5, "c", tenant=5),
            make_record(6, "2025-04-01", "{}", "other"),
        ],
    )
    original_overwrite = Table.overwrite

    def fail_on_dead_letters(table, *args):
        if table.name == "orders_dead_letters":
            raise OSError("storage failure made up for the test")
        original_overwrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite", fail_on_dead_letters)
        dead_letter_redrive(spark, data.path, settings)
    outcomes = sorted(
        (row.record_offset, row.outcome, row.broken_rules, row.tenant)
        for row in dead_letter_redrive(spark, data.path, settings).collect()
    )
    invalid = [
        (5, "still_invalid", "type", None),
        (6, "still_invalid", "unknown_topic", None),
    ]
    assert outcomes == [
        (1, "duplicate", "", "t1"),
        (3, "recovered", "", "t\N{EURO SIGN}"),
        (4, "duplicate", "", None),
        *invalid,
    ]

    warehouse = Warehouse(spark, settings.warehouse)
    silver = warehouse.table("silver", ORDER.silver)
    folders = silver.folders()
    assert Counter(
        row.outcome for row in dead_letter_redrive(spark, data.path, settings).collect()
    ) == {"still_invalid": 2}
    assert silver.folders() == folders and len(folders) == 2
    assert sorted(
        (row.record_offset, row.tenant) for row in silver.read().collect()
    ) == [(2, None), (3, "t\N{EURO SIGN}")]
    (dead_letter,) = (
        warehouse.table("quarantine", "orders_dead_letters").read().collect()
    )
    assert dead_letter.faults == [("tenant", "tenant", "type")]


def test_replay_resumes_from_its_start_position_without_affecting_other_streams(
    spark, tiny, data, settings
):
    for table in ("topic_records", "consumer_positions"):
        data.add(table, read_rows(tiny, table))
    first_run = collect_rows(topic_replay_from_point(spark, data.path, settings))
    new_record = {
        **make_record(10**15, "2030-01-01", "{}"),
        "partition_no": next(
            r
            for r in first_run
            if r["start_kind"] == "time" and r["topic"] == ORDER.topic
        )["partition_no"],
    }
    second_run = collect_rows(
        topic_replay_from_point(
            spark, data.add("topic_records", [new_record]).path, settings
        )
    )
    assert_same_rows(
        [row for row in second_run if row["record_offset"] != 10**15], first_run
    )
    assert len(second_run) - len(first_run) == 1 + len(
        {row["group_id"] for row in read_rows(tiny, "consumer_positions")}
    )
    assert_matches_sql(
        topic_log_stream(spark, data.path, settings), topic_log_stream, data.path
    )


def test_scores_are_independent_of_batching_and_restart_does_not_retrain(
    spark, small, data, settings
):
    data.add(PAYMENT.archive, read_rows(small, PAYMENT.archive))
    for part in range(2):
        scores_df = payment_scoring_stream(
            spark,
            data.add("topic_records", read_rows(small, "topic_records")[part::2]).path,
            settings,
        )
    assert_same_rows(
        collect_rows(scores_df), collect_rows(payment_scoring_stream(spark, small))
    )
    warehouse = Warehouse(spark, settings.warehouse)
    stored_df = warehouse.table("gold", "gold_payment_scores").read()
    assert [
        row.model_version
        for row in stored_df.select("model_version").distinct().collect()
    ] == list_model_versions(warehouse, START_RISK_MODEL)
