"""Maintenance jobs are safe to rerun, restrict to a range and interrupt."""

import json
from collections import Counter

import pytest

from eventweir.domains import ACTIVITY, DOMAINS, PAYMENT
from eventweir.jobs import get_all_jobs
from eventweir.plans.upkeep.backfill import file_replay_backfill
from eventweir.plans.upkeep.merges import payments_current_merge
from eventweir.plans.upkeep.restatement import gold_late_restatement
from eventweir.plans.upkeep.storage import archive_compaction, retention_expiry
from eventweir.settings import Settings
from eventweir.sources.tables import Table, folder_date
from eventweir.sources.topics import read_dump, read_records, write_dump
from eventweir.sources.warehouse import Warehouse
from tests.helpers import (
    DataFolder,
    assert_same_rows,
    parse_utc,
    read_distinct_events,
    example,
    read_rows,
    make_record,
    collect_rows,
)


def test_payments_merge_is_idempotent(spark, small, settings):
    first_run, second_run = (
        payments_current_merge(spark, small, settings) for _ in range(2)
    )
    assert {row.merge_action for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.merge_action for row in second_run.collect()} == {"unchanged"}
    state_columns = first_run.columns[:-2]
    assert_same_rows(
        collect_rows(second_run.select(state_columns)),
        collect_rows(first_run.select(state_columns)),
    )


def test_backfill_in_two_time_ranges_matches_full_backfill(
    spark, odd, settings, tmp_path
):
    dump = str(tmp_path / "dump")
    write_dump(read_records(spark, odd), dump)
    assert_same_rows(
        collect_rows(read_dump(spark, dump)), read_rows(odd, "topic_records")
    )

    def backfill_and_count_inserts(**bounds):
        return sum(
            row.inserted
            for row in file_replay_backfill(
                spark, odd, settings, dump=dump, **bounds
            ).collect()
        )

    assert backfill_and_count_inserts(sent_before="2025-04-03") > 0
    assert backfill_and_count_inserts(sent_from="2025-04-02T21:00:00-03:00") > 0
    assert backfill_and_count_inserts() == 0


def test_restatement_rewrites_only_dates_with_late_events_and_is_idempotent(
    spark, tiny, settings
):
    first_run = gold_late_restatement(spark, tiny, settings).collect()
    table = Warehouse(spark, settings.warehouse).table("gold", "gold_daily_activity")
    restated_dates = {str(row.event_date) for row in first_run}
    assert (
        set(map(folder_date, table.current.changed))
        == restated_dates
        < set(map(folder_date, table.folders()))
    )
    stored_rows = collect_rows(table.read())
    assert sorted(gold_late_restatement(spark, tiny, settings).collect()) == sorted(
        first_run
    )
    assert_same_rows(collect_rows(table.read()), stored_rows)


def test_later_restatement_publishes_new_dates_despite_future_dated_event(
    spark, tiny, data, settings
):
    deliveries = sorted(
        read_rows(tiny, ACTIVITY.archive), key=lambda row: row["ingestion_time"]
    )
    future_event = {
        **deliveries[0],
        "event_id": "from_the_future",
        "event_time": parse_utc("2026-03-01"),
    }
    for batch in ([future_event, *deliveries[:250]], deliveries[250:]):
        gold_late_restatement(spark, data.add(ACTIVITY.archive, batch).path, settings)
    table = Warehouse(spark, settings.warehouse).table("gold", "gold_daily_activity")
    expected = Counter(
        (e["event_time"].date(), e["region"])
        for e in read_distinct_events(data.path, ACTIVITY.archive)
    )
    assert {
        (row.event_date, row.region): row.events for row in table.read().collect()
    } == expected


OUTPUT_TABLE_BY_JOB = {
    "retention_expiry": "deliveries/order_events",
    "archive_compaction": "deliveries/activity_events",
    "payments_current_merge": "silver/silver_current_payments",
    "file_replay_backfill": "history/payment_events",
    "gold_late_restatement": "gold/gold_daily_activity",
}


@pytest.mark.parametrize("name", OUTPUT_TABLE_BY_JOB)
def test_incremental_run_matches_fresh_run_after_archives_grow(
    spark, tiny, tmp_path, run_ahead, name
):
    def check(name):
        session = spark.newSession()
        folder = DataFolder(tmp_path / name, tiny)

        def run_and_read_output(warehouse):
            settings = Settings(warehouse=str(tmp_path / warehouse / name), retries=0)
            get_all_jobs()[name](session, folder.path, settings)
            return collect_rows(
                Table(
                    session, f"{settings.warehouse}/{OUTPUT_TABLE_BY_JOB[name]}"
                ).read()
            )

        # The topic holds a conflicting version of an event that only reaches the archive later.
        archived_later = read_rows(tiny, PAYMENT.archive)[1]
        conflicting_event = {
            **example(tiny, PAYMENT),
            "event_id": archived_later["event_id"],
            "payment_id": "pay_rival",
        }
        folder.add(
            "topic_records",
            [
                *read_rows(tiny, "topic_records"),
                make_record(
                    -1, "2025-04-01", json.dumps(conflicting_event), PAYMENT.topic
                ),
            ],
        )
        for part in range(2):
            for domain in DOMAINS:
                folder.add(domain.archive, read_rows(tiny, domain.archive)[part::2])
            incremental_rows = run_and_read_output("kept")
        assert incremental_rows
        assert_same_rows(incremental_rows, run_and_read_output("fresh"))

    run_ahead(check)


def test_expiry_respects_retention_days_without_rewriting_data(spark, tiny, settings):
    first_run = retention_expiry(spark, tiny, settings, retention_days=3).collect()
    assert all(
        row.rows_after == (row.rows_before if row.age_days < 3 else 0)
        for row in first_run
    )
    table = Warehouse(spark, settings.warehouse).table("deliveries", ACTIVITY.archive)
    assert len(table.data.entries("")) == 1
    second_run = retention_expiry(spark, tiny, settings, retention_days=3).collect()
    assert sorted(second_run) == sorted(row for row in first_run if not row.expired)


def test_compaction_preserves_all_deliveries_after_interruption(
    spark, odd, settings, monkeypatch
):
    def interrupt_before_commit(table, _, df):
        table._write(df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "rearrange", interrupt_before_commit)
        archive_compaction(spark, odd, settings)
    partition_stats = collect_rows(archive_compaction(spark, odd, settings))

    deliveries = read_rows(odd, ACTIVITY.archive)
    table = Warehouse(spark, settings.warehouse).table("deliveries", ACTIVITY.archive)
    assert_same_rows(collect_rows(table.read().drop("event_date")), deliveries)
    assert {s["event_date"]: s["row_count"] for s in partition_stats} == Counter(
        r["event_time"].date() for r in deliveries
    )
    for stats in partition_stats:
        partition_rows = [
            row for row in deliveries if row["event_time"].date() == stats["event_date"]
        ]
        ids, keys, times = (
            {row[column] for row in partition_rows}
            for column in ("event_id", "partition_key", "event_time")
        )
        assert list(stats.values())[2:6] == [
            len(ids),
            len(keys),
            min(times),
            max(times),
        ]
        assert stats["files_after"] == 1 <= stats["files_before"]
    assert max(stats["files_before"] for stats in partition_stats) > 1
